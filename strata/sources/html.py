"""Record extraction from fetched HTML pages.

Pages arrive as rows ``(page_id, html, ...)``; ``mapInPandas`` parses each Arrow batch of
pages on the executors with the standard library's tolerant ``html.parser`` (script bodies
are raw text, entities are decoded). Only per-page Python runs here; ordering, de-duplication
and numbering of the records stay in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors run the parser without this package installed: ship the module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have a closing tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


@dataclass(frozen=True)
class Selector:
    """An element by tag name and one class token, e.g. ``span.a-text-normal``."""

    tag: str
    cls: str

    def matches(self, tag: str, classes: set[str]) -> bool:
        return tag == self.tag and self.cls in classes


class _RecordParser(HTMLParser):
    def __init__(self, container: Selector, fields: Sequence[tuple[str, Selector]]):
        super().__init__(convert_charrefs=True)
        self.container = container
        self.fields = list(fields)
        self.stack: list[str] = []
        self.open: list[dict] = []  # containers being read, innermost last
        self.done: list[dict] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        if tag not in VOID_TAGS:
            self.stack.append(tag)
        depth = len(self.stack)
        if tag in VOID_TAGS:
            return
        # An element belongs to all containers around it.
        for rec in self.open:
            for name, sel in self.fields:
                if name not in rec["values"] and name not in rec["capturing"] and sel.matches(tag, classes):
                    rec["capturing"][name] = {"depth": depth, "text": []}
        if self.container.matches(tag, classes):
            self.open.append({"position": self.count, "depth": depth, "values": {}, "capturing": {}})
            self.count += 1

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            depth = len(self.stack)
            top = self.stack.pop()
            self._close_depth(depth)
            if top == tag:
                break

    def _close_depth(self, depth: int) -> None:
        for rec in self.open:
            for name in [n for n, c in rec["capturing"].items() if c["depth"] == depth]:
                cap = rec["capturing"].pop(name)
                rec["values"][name] = "".join(cap["text"]).strip()
        while self.open and self.open[-1]["depth"] == depth:
            self.done.append(self.open.pop())

    def handle_data(self, data):
        for rec in self.open:
            for cap in rec["capturing"].values():
                cap["text"].append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close_depth(len(self.stack))
            self.stack.pop()
        self.done.extend(self.open)
        self.open = []
        return sorted(self.done, key=lambda r: r["position"])


def extract_records(html: str | None, container: Selector, fields: Sequence[tuple[str, Selector]]) -> list[tuple[int, dict]]:
    """``(position, values)`` for each container holding all fields; position counts every
    container of the page, kept or not, from 0."""
    if not html:
        return []
    parser = _RecordParser(container, fields)
    parser.feed(html)
    out = []
    for rec in parser.finish():
        if all(name in rec["values"] for name, _ in fields):
            out.append((rec["position"], rec["values"]))
    return out


def html_records(
    pages: DataFrame,
    html_col: str,
    keep: Sequence[str],
    container: Selector,
    fields: Sequence[tuple[str, Selector]],
) -> DataFrame:
    """One row per kept container: the ``keep`` columns of its page, ``position`` and one text
    column per field."""
    names = [n for n, _ in fields]
    in_schema = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join([f"{k} {in_schema[k]}" for k in keep] + ["position int"] + [f"{n} string" for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                page = rec._asdict()
                for pos, values in extract_records(page[html_col], container, fields):
                    rows.append([page[k] for k in keep] + [pos] + [values[n] for n in names])
            yield pd.DataFrame(rows, columns=[*keep, "position", *names])

    return pages.select(*keep, html_col).mapInPandas(parse, schema)
