"""HTML page extraction as Spark jobs.

``parse_pages`` is the single Python step: an Arrow-batched ``mapInArrow`` that
turns each page's HTML into generic nested arrays (see ``dom.parse_page``).
Every other function here is a Column expression over those arrays, so the
extraction rules run inside the JVM, page-locally, with no shuffle.

Filter and project *before* ``parse_pages``: Catalyst cannot push predicates or
column pruning through a Python map.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.text import first_line, lstrip_chars, split_once, strip_chars, strip_ws
from quaywise.operators import dom

# Ship the tree builder to Python workers by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(dom)

TITLE_MARKER = "PKK."
HEADING_PRIORITY = ("h1", "h2", "h3", "h4", "title")
SNIPPET_CHARS = 120

CELL = T.StructType([T.StructField("th", T.BooleanType()), T.StructField("text", T.StringType())])
ROW = T.StructType([T.StructField("marker", T.BooleanType()), T.StructField("cells", T.ArrayType(CELL))])
PAIR = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()), T.StructField("pos", T.IntegerType())])
TABLE = T.StructType([T.StructField("rows", T.ArrayType(ROW)), T.StructField("pairs", T.ArrayType(PAIR))])
HEADING = T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())])
PARSED_FIELDS = [
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("headings", T.ArrayType(HEADING)),
    T.StructField("tables", T.ArrayType(TABLE)),
    T.StructField("badge_hit", T.StringType()),
    T.StructField("badge_first", T.StringType()),
]

_A_CELL = pa.struct([("th", pa.bool_()), ("text", pa.string())])
_A_ROW = pa.struct([("marker", pa.bool_()), ("cells", pa.list_(_A_CELL))])
_A_PAIR = pa.struct([("k", pa.string()), ("v", pa.string()), ("pos", pa.int32())])
_A_TYPES = [
    pa.list_(pa.string()),
    pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string())])),
    pa.list_(pa.struct([("rows", pa.list_(_A_ROW)), ("pairs", pa.list_(_A_PAIR))])),
    pa.string(),
    pa.string(),
]

# Pages that are held parsed at once. A parsed page takes many times the memory of its text.
PAGES_AT_ONCE = 200

SERVICE_FIELDS = (
    "service", "requested_at", "approved_at", "process", "status",
    "verifier", "product_no", "berth", "integration_status",
)
# Service names by phase, matched exactly.
ARRIVAL_SERVICES = ("RPKRO", "PPK", "PKK", "SPM")
DEPARTURE_SERVICES = ("SPOG", "SPB", "SPK PANDU")
PILOTAGE_SERVICE = "SPK PANDU"


def parse_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with the parsed page arrays; other columns pass through."""
    keep = [f for f in pages.schema.fields if f.name != html_col]
    names = [f.name for f in keep]
    out_schema = T.StructType(keep + PARSED_FIELDS)

    def parse_batches(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                cols = [batch.column(n) for n in names]
                with dom.no_collecting():
                    parsed = dom.parse_all(batch.column(html_col).to_pylist())
                    cols += [pa.array([p[i] for p in parsed], type=typ) for i, typ in enumerate(_A_TYPES)]
                    del parsed
                yield pa.RecordBatch.from_arrays(cols, names + [f.name for f in PARSED_FIELDS])

    return pages.select(*names, html_col).mapInArrow(parse_batches, out_schema)


# ---------------------------------------------------------------- text and title


def page_text_col(sep: str = " | ") -> Column:
    return F.array_join(F.col("texts"), sep)


def title_col(marker: str = TITLE_MARKER) -> Column:
    """First heading containing ``marker`` by tag priority, else a text snippet."""
    prio = " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(HEADING_PRIORITY))
    heading = F.expr(
        "try_element_at(array_sort(filter(transform(headings, (h, i) -> named_struct("
        f"'p', CASE h.tag {prio} END, 'i', i, 'text', h.text)), "
        f"h -> instr(h.text, '{marker}') > 0)), 1).text"
    )
    full = F.array_join(F.col("texts"), " ")
    pos = F.instr(full, marker)
    snippet = F.when(pos > 0, first_line(full.substr(pos, F.lit(SNIPPET_CHARS))))
    return F.coalesce(heading, snippet)


def split_title(title: Column):
    """(call_no, vessel): split at the first ' - '; vessel is '' without one."""
    return split_once(title, " - ")


# ---------------------------------------------------------------- key : value rows


def with_key_values(df: DataFrame, table_index: int, out: str) -> DataFrame:
    """Add ``out``: array<struct<k, v, pos>> of the table's distinct keys, as ``dom.key_values`` finds them.

    They come with the parsed page, since Spark copies what a filter asks for below the columns it is computed from, and
    would work out a long expression anew for each entry.
    """
    return df.withColumn(out, F.coalesce(F.get("tables", F.lit(table_index))["pairs"], F.array().cast(T.ArrayType(PAIR))))


def kv_lookup(entries: str, key: str) -> Column:
    """Value of ``key`` among de-duplicated entries, NULL if absent."""
    safe = key.replace("'", "\\'")
    return F.expr(f"try_element_at(filter({entries}, x -> x.k = '{safe}'), 1).v")


def schedule_field(entries: str, token: str) -> Column:
    """ETA/ETD: last key containing the token, first value containing it, free text."""
    by_key = F.expr(f"try_element_at(filter({entries}, x -> instr(upper(x.k), '{token}') > 0), -1).v")
    by_value = F.expr(f"try_element_at(filter({entries}, x -> instr(upper(x.v), '{token}') > 0), 1).v")
    text = F.array_join(F.col("texts"), " | ")
    pos = F.instr(text, token)
    after = lstrip_chars(text.substr(pos + len(token), F.lit(80 - len(token))), " :|-")
    by_text = F.when(pos > 0, strip_ws(F.substring_index(after, "|", 1)))
    return F.when(F.size("tables") == 0, F.lit("")).otherwise(
        F.coalesce(by_key, by_value, by_text, F.lit(""))
    )


# ---------------------------------------------------------------- service rows


def service_rows_col() -> Column:
    """array<struct<pos, 9 fields>> of a page's service log rows in page order."""
    fields = ", ".join(
        f"'{name}', coalesce(get(r.cells, {i}).text, '')" for i, name in enumerate(SERVICE_FIELDS)
    )
    return F.expr(
        "transform(flatten(transform(filter(tables, (t, ti) -> ti > 0 AND exists(t.rows, r -> r.marker)), "
        "t -> filter(t.rows, (r, ri) -> ri > 0 AND size(r.cells) >= 5))), "
        f"(r, pos) -> named_struct('pos', pos, {fields}))"
    )


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "\\'") + "'" for v in values)


def phase_filter(services: str, phase: str) -> str:
    names = ARRIVAL_SERVICES if phase == "arrival" else DEPARTURE_SERVICES
    return f"filter({services}, s -> s.service IN ({_in_list(names)}))"


def phase_col(service: Column) -> Column:
    return (
        F.when(service.isin(list(ARRIVAL_SERVICES)), "arrival")
        .when(service.isin(list(DEPARTURE_SERVICES)), "departure")
        .otherwise("other")
    )


def statuses_col(services: str, phase: str) -> Column:
    return F.expr(f"array_join(transform({phase_filter(services, phase)}, s -> s.status), '; ')")


def first_of_phase(services: str, phase: str) -> Column:
    return F.expr(f"try_element_at({phase_filter(services, phase)}, 1)")


# ---------------------------------------------------------------- badges


def captain_raw_col() -> Column:
    return F.coalesce(F.col("badge_hit"), F.nullif(F.col("badge_first"), F.lit("")))


def clean_key(c: Column) -> Column:
    """Drop outer whitespace, then trailing colons and what whitespace stood before them."""
    return strip_ws(F.rtrim(strip_ws(c), F.lit(":")))


def clean_value(c: Column) -> Column:
    return strip_ws(c)


def clean_name(c: Column) -> Column:
    """Drop captain role labels, then strip ' :,-' and whitespace; NULL is ''."""
    out = F.coalesce(c, F.lit(""))
    for label in ("nakhoda", "captain"):
        for form in (label, label.upper(), label.capitalize()):
            out = F.replace(out, F.lit(form), F.lit(""))
    return strip_ws(strip_chars(out, " :,-"))
