"""Landed registry shards: reading, decoding study records and choosing paths.

A landed row holds its study either as a nested ``studies.protocolSection``
struct or, where the shard stored it as text, as ``protocol_json``.  The
helpers here give one view over both forms while reading only the nested
fields a job needs: struct paths are pruned by Parquet nested-column pruning,
and JSON text is parsed with a schema pruned to the same paths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.functions import integral_count
from trialstar.sources.schemas import PROTOCOL_TEXT, REGISTRY_PAGES, prune

# Landed rows are ordered by page, then by position within the page.
LOAD_ORDER = ("ingest_date", "run_id", "page_no", "pos")
PAGE_COLUMNS = ("ingest_date", "run_id", "page_no", "pos")
PROTOCOL_ROOT = "studies.protocolSection"
NCT_ID = "identificationModule.nctId"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Landed shards under ``path``, read with the declared schema."""
    return spark.read.schema(REGISTRY_PAGES).parquet(path)


def is_text_form() -> Column:
    """The record came as JSON text (the shard stored no nested struct)."""
    return F.col("studies").isNull()


def has_text() -> Column:
    """The row carries its record as JSON text.

    A shard stores text only where it stores no struct, so for reading field
    values this is the same split as :func:`is_text_form`, and it keeps the
    struct out of the test: a filter on ``studies IS NULL`` would make the
    scan read the whole nested record instead of the chosen fields.
    """
    return F.col("protocol_json").isNotNull()


def json_is_object(text: Column | str) -> Column:
    """The text is one well-formed JSON object (``{}`` included) and nothing else."""
    t = F.col(text) if isinstance(text, str) else text
    return json_is_valid(t) & t.rlike(r"^\s*\{")


#: What Spark's JSON parser accepts beyond the standard, switched off.
STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false",
               "allowNumericLeadingZeros": "false", "allowUnquotedControlChars": "false",
               "allowBackslashEscapingAnyCharacter": "false", "allowComments": "false"}


def json_is_valid(text: Column | str) -> Column:
    """The text is one well-formed JSON value of any kind (object, array, scalar or null).

    Parsers stop after the first value, so the text is judged as the first element of
    an array whose second and last one is a number that cannot be in the text, its own hash:
    anything before or after the value moves or loses that number.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), t, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == mark), F.lit(False))


def _walk(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c.getField(part)
    return c


def with_protocol_fields(pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add one column per ``alias -> dotted path`` under ``protocolSection``.

    The value comes from the nested struct, or else from ``protocol_json`` when
    that text is a JSON object (NULL when there is neither).
    """
    text_schema = prune(PROTOCOL_TEXT, list(fields.values()))
    parsed = F.when(json_is_object("protocol_json"), F.from_json("protocol_json", text_schema))
    # The struct leaves are taken in the same projection that parses the text,
    # so the scan sees only those leaves and reads nothing else of the record.
    leaves = {f"_s{i}": F.col(f"{PROTOCOL_ROOT}.{path}") for i, path in enumerate(fields.values())}
    staged = pages.withColumns({"_parsed": parsed, **leaves})
    cols = {}
    for i, (alias, path) in enumerate(fields.items()):
        from_text = _walk(F.col("_parsed"), path)
        if path.endswith("enrollmentInfo.count"):
            from_text = integral_count(from_text)
        cols[alias] = F.coalesce(F.col(f"_s{i}"), F.when(has_text(), from_text))
    return staged.withColumns(cols).drop("_parsed", *leaves)


def valid_records(pages: DataFrame, fields: Mapping[str, str] | None = None) -> DataFrame:
    """Landed rows whose protocol has a non-empty ``nctId``, with the chosen fields.

    Adds ``nct_id`` (exactly as given) and the requested field columns;
    whole-row duplicates stay, so every copy's children are kept.
    """
    wanted = {"nct_id": NCT_ID, **(fields or {})}
    return with_protocol_fields(pages, wanted).where(F.col("nct_id") != "")


def scan_protocol(pages: DataFrame, paths: Mapping[str, str] | None = None) -> DataFrame:
    """Only the chosen nested paths of the stored struct, one row per landed row.

    With no paths, the whole ``protocolSection`` struct is returned.  Records
    that arrived as text give NULL, as does any path through a NULL struct.
    """
    if not paths:
        return pages.select(*PAGE_COLUMNS, F.col(PROTOCOL_ROOT).alias("protocol_section"))
    return pages.select(
        *PAGE_COLUMNS, *[F.col(f"{PROTOCOL_ROOT}.{p}").alias(a) for a, p in paths.items()]
    )
