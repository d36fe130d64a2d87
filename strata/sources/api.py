"""HTTP API extraction re-aimed at tables of requests, and payload normalization.

``fetch_api`` runs one GET per request row inside ``mapInPandas`` on the executors, through a
transport the caller injects (a real HTTP client in production, a file or dictionary lookup in
tests); an HTTP error fails only its own request. ``normalize_api_payload`` turns response
bodies into rows with built-in JSON functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Executors run these functions without this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]

RESPONSE_SCHEMA = "status int, body string, size_bytes long, error string"


def forwarded_params(request: Mapping[str, str] | None, prefix: str = "param_") -> dict[str, str]:
    """Only ``param_*`` keys are sent, prefix kept."""
    return {k: v for k, v in (request or {}).items() if k.startswith(prefix)}


def fetch_api(requests: DataFrame, base_url: str, table_col: str, request_col: str, transport: Transport, keep: list[str]) -> DataFrame:
    """GET ``base_url/<table>`` for every request row; columns ``keep`` plus status, body,
    size and error. Failed requests carry their error and no body."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields if f.name in keep]) + ", " + RESPONSE_SCHEMA

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                url = f"{base_url.rstrip('/')}/{rec[table_col]}"
                params = forwarded_params(rec.get(request_col))
                try:
                    status, body = transport(url, params)
                    error = None if 200 <= status < 300 else f"HTTP {status}"
                    if error:
                        body = None
                except Exception as exc:
                    status, body, error = None, None, str(exc)
                size = len(body.encode("utf-8")) if body is not None else None
                out.append({**{k: rec[k] for k in keep}, "status": status, "body": body, "size_bytes": size, "error": error})
            yield pd.DataFrame(out, columns=[*keep, "status", "body", "size_bytes", "error"])

    return requests.mapInPandas(run, schema)


def payload_records(body: Column) -> Column:
    """JSON text of the record list in a body: the ``data`` list of an object that has one,
    the body itself when it is a list, else the body as a one-element list."""
    is_list = F.ltrim(body).startswith("[")
    has_data = F.coalesce(F.array_contains(F.json_object_keys(body), "data"), F.lit(False))
    return (
        F.when(is_list, body)
        .when(has_data, F.get_json_object(body, "$.data"))
        .otherwise(F.concat(F.lit("["), body, F.lit("]")))
    )


def normalize_api_payload(df: DataFrame, body_col: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """One row per record of each body, typed by ``schema``; bodies that are not JSON give
    no rows."""
    record_type = schema.simpleString()
    parsed = F.from_json(payload_records(F.col(body_col)), f"array<{record_type}>")
    empty = F.array().cast(f"array<{record_type}>")
    return df.select(*(keep or []), F.inline(F.coalesce(parsed, empty)))
