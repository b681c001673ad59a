"""Reading and amending ``.yarnrc.yml`` against the install-safety policy.

Spark has no YAML reader, so this is the one per-row Python helper of the
audit: a vectorised (Arrow-batched) pandas UDF that composes each file with
PyYAML, reports which policy keys the top-level mapping holds, and produces
the amended text.  Edits are only insertions: comments, line ends, indentation
and the style of lists stay as the file has them.
"""

from __future__ import annotations

import copy
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    import yaml
except ImportError:  # the audit reports a clear error when it runs
    yaml = None

# The policy: settings and the values written when they are absent.
SCRIPTS_KEY, SCRIPTS_VALUE = "enableScripts", "false"
AGE_GATE_KEY, AGE_GATE_VALUE = "npmMinimalAgeGate", "3d"
PREAPPROVED_KEY, PREAPPROVED_SCOPE = "npmPreapprovedPackages", "@cuebox-module/*"

INSPECTION = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("has_scripts", T.BooleanType()),
    T.StructField("has_gate", T.BooleanType()),
    # absent, with (a list holding the scope), without (a list lacking it), other (not a list)
    T.StructField("list_state", T.StringType()),
    T.StructField("amended", T.StringType()),
])


NEW_ITEM = f'"{PREAPPROVED_SCOPE}"'
LINE_END = re.compile(r"\r\n|\n|\r")


def _reader(text: str):
    """PyYAML's loader, which also reads what it refuses: tabs as white space between words."""

    class Reader(yaml.SafeLoader):
        def _blank(self) -> None:
            run = re.compile(r"[ \t]*").match(self.buffer, self.pointer)[0]
            if "\t" in run:
                self.buffer = self.buffer[:self.pointer] + " " * len(run) + self.buffer[self.pointer + len(run):]

        def scan_to_next_token(self) -> None:
            super().scan_to_next_token()
            while self.peek() == "\t":
                line = self.buffer.rfind("\n", 0, self.pointer) + 1
                indenting = not self.flow_level and not self.buffer[line:self.pointer].strip()
                if indenting and not re.compile(r"[ \t]*(#|\r|\n|\0)").match(self.buffer, self.pointer):
                    return  # block structure may not be indented by tabs
                self._blank()
                super().scan_to_next_token()

        def scan_plain_spaces(self, indent, start_mark):
            self._blank()
            return super().scan_plain_spaces(indent, start_mark)

        def parse_implicit_document_start(self):
            while self.check_token(yaml.DocumentEndToken):
                self.get_token()  # it may close a document that has only comments
            return super().parse_implicit_document_start()

        def compose_node(self, parent, index):
            alias = self.peek_event() if self.check_event(yaml.AliasEvent) else None
            node = super().compose_node(parent, index)
            if alias:  # it stands where the alias is, not where its content is
                node = copy.copy(node)
                node.start_mark, node.end_mark, node.aliased = alias.start_mark, alias.end_mark, True
            return node

    return Reader(text)


def _root(text: str):
    """Composed top-level node, or raise for invalid YAML; None for a document without content."""
    reader = _reader(text)
    try:
        root = reader.get_single_node()
    finally:
        reader.dispose()
    nothing = isinstance(root, yaml.ScalarNode) and root.value == "" and root.style is None
    return None if nothing and root.tag == "tag:yaml.org,2002:null" else root


def inspect_text(text: str | None) -> dict:
    """Policy facts and the amended text of one file (pure Python, no Spark)."""
    unreadable = {"readable": False, "has_scripts": None, "has_gate": None,
                  "list_state": None, "amended": None}
    if yaml is None:
        raise ImportError("PyYAML is required to audit .yarnrc.yml files")
    if text is None:
        return unreadable
    try:
        root = _root(text)
    except yaml.YAMLError:
        return unreadable
    if root is not None and not isinstance(root, yaml.MappingNode):
        return unreadable
    pairs = [] if root is None else root.value
    keys = {k.value: v for k, v in pairs if isinstance(k, yaml.ScalarNode)}
    if len(keys) != sum(isinstance(k, yaml.ScalarNode) for k, _ in pairs):
        return unreadable  # a mapping's keys must be unique (YAML 1.2)
    has_scripts = SCRIPTS_KEY in keys
    has_gate = AGE_GATE_KEY in keys
    listed = keys.get(PREAPPROVED_KEY)
    if listed is None and PREAPPROVED_KEY not in keys:
        list_state = "absent"
    elif isinstance(listed, yaml.SequenceNode):
        held = any(isinstance(i, yaml.ScalarNode) and i.value == PREAPPROVED_SCOPE
                   for i in listed.value)
        list_state = "with" if held else "without"
    else:
        list_state = "other"
    add_list = None if has_gate else {"absent": "create", "without": "append"}.get(list_state)
    amended = _amend(text, root, not has_scripts, not has_gate, add_list, listed)
    return {"readable": True, "has_scripts": has_scripts, "has_gate": has_gate,
            "list_state": list_state, "amended": amended}


def _last(node):
    """The node that comes last in a collection."""
    last = node.value[-1]
    return last[1] if isinstance(last, tuple) else last


def _content_end(text: str, node) -> int:
    """Where a node's own text ends; a block collection's end mark lies at whatever follows it."""
    end = node.end_mark.index
    if hasattr(node, "aliased"):
        return end
    if isinstance(node, yaml.ScalarNode):
        if node.style not in ("|", ">"):
            return end
        block = text[node.start_mark.index:end]
        keeps_blank_lines = "+" in LINE_END.split(block)[0].partition("#")[0]
        return end if keeps_blank_lines else node.start_mark.index + len(block.rstrip())
    return end if node.flow_style or not node.value else _content_end(text, _last(node))


def _next_line(text: str, position: int) -> int:
    """Start of the line after the one that ends a node at ``position``."""
    if position and text[position - 1] in "\r\n":
        return position  # a block text that keeps its blank lines ends behind them
    ended = LINE_END.search(text, position)
    return ended.end() if ended else len(text)


def _indentation(text: str, position: int) -> str:
    """White space at the start of the line of ``position``."""
    line = max(text.rfind("\n", 0, position), text.rfind("\r", 0, position)) + 1
    return re.compile(r"[ \t]*").match(text, line)[0]


def _flow_insertion(text: str, node, entry: str) -> tuple[int, str]:
    """Position and text that add ``entry`` directly after the last one of a flow collection."""
    if not node.value:
        opening = re.compile(r"[\[{]").search(text, node.start_mark.index)  # an anchor or tag may precede it
        return opening.end(), entry
    return _content_end(text, _last(node)), ", " + entry


def _document_end(text: str) -> int:
    """Position of the ``...`` line that closes the document, else the end of the text."""
    reader = _reader(text)
    while reader.check_token():
        token = reader.get_token()
        if isinstance(token, yaml.DocumentEndToken):
            return token.start_mark.index
    return len(text)


def _amend(text: str, root, add_scripts: bool, add_gate: bool, add_list: str | None,
           listed) -> str:
    """Insert the missing settings into ``text``, keeping every existing byte.

    A list that is an alias is left as it is: an insertion there would change
    the other place too.
    """
    if not (add_scripts or add_gate or add_list):
        return text
    first_end = LINE_END.search(text)
    newline = first_end[0] if first_end else "\n"
    if text and text[-1] not in "\r\n":
        text += newline  # node positions before the end stay valid
    edits: list[tuple[int, int, str]] = []
    settings = [f"{SCRIPTS_KEY}: {SCRIPTS_VALUE}"] * add_scripts + [f"{AGE_GATE_KEY}: {AGE_GATE_VALUE}"] * add_gate
    if add_list == "append" and not hasattr(listed, "aliased"):
        if listed.flow_style or not listed.value:
            position, entry = _flow_insertion(text, listed, NEW_ITEM)
        else:
            dash = text.rindex("-", 0, listed.value[0].start_mark.index + 1)
            position = _next_line(text, _content_end(text, listed))
            entry = f"{_indentation(text, dash)}- {NEW_ITEM}{newline}"
        edits.append((position, 0, entry))
    if root is not None and root.flow_style:
        if add_list == "create":
            settings.append(f"{PREAPPROVED_KEY}: [ {NEW_ITEM} ]")
        if settings:
            position, entry = _flow_insertion(text, root, ", ".join(settings))
            edits.append((position, 1, entry))
    else:
        has_keys = root is not None
        indent = _indentation(text, root.value[0][0].start_mark.index) if has_keys else ""
        if add_list == "create":
            settings += [f"{PREAPPROVED_KEY}:", f"  - {NEW_ITEM}"]
        position = _next_line(text, _content_end(text, root)) if has_keys else _document_end(text)
        edits.append((position, 1, "".join(f"{indent}{line}{newline}" for line in settings)))
    # Apply from the end; at one position the list item lands before new keys.
    for position, _, piece in sorted(edits, reverse=True):
        text = text[:position] + piece + text[position:]
    return text


@F.pandas_udf(INSPECTION)
def inspect_yarnrc_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [inspect_text(None if t is None or (isinstance(t, float)) else t) for t in texts]
    return pd.DataFrame(rows, columns=[f.name for f in INSPECTION.fields])


def inspect_yarnrc(text: Column) -> Column:
    """Struct of policy facts and amended text for a ``.yarnrc.yml`` content column."""
    return inspect_yarnrc_udf(text)
