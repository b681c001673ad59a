-- Every distinct (platform, release) with its release group and row count.
SELECT os_platform AS platform, os_release,
       CASE WHEN os_platform = 'linux' AND regexp_matches(os_release, '^(\d+\.\d+)')
            THEN regexp_extract(os_release, '^(\d+\.\d+)', 1) ELSE os_release END AS release_group,
       count(*) AS installs
FROM installs GROUP BY os_platform, os_release
