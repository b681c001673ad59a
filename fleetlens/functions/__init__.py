"""Column expressions: report periods, version and release rules, semantic
versions, file decoding and JSON fields, and the ``.yarnrc.yml`` reader."""
