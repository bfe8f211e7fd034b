"""Cleaning raw export rows into pseudonymised line items.

Rows travel once: they are dealt out by order, and in each order exact duplicates go and the order fields are filled down.  This
needs no second exchange, as equal rows have the same order number.

Orders with more lines than a block (``FILL_BLOCK``), and the rows without an order number if they are as many, are counted
beforehand and take a way on which no order is handled by one task:

1. Exact duplicates go with a grouping on all content columns.  Partial
   aggregation folds repeated rows before the exchange, and the exchange hashes
   the whole content, so the lines of a very large order spread over all tasks.
2. The forward fill runs per (order, block of ``line_id``): a running
   ``last(ignorenulls)`` inside each block, in parallel.
3. Each block's last line (already filled inside the block) goes into a small
   table of one row per (order, block).  A running window over the blocks of
   each order gives the value carried into every later block, and only blocks
   that receive a value are joined back.  A large order thus becomes many
   blocks and a short list of block ends, not one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repeatlens import schema as S
from repeatlens.functions import text
from repeatlens.functions.sql import compose


def is_empty_row(df: DataFrame) -> F.Column:
    """True when every column but line_id and export_file is null."""
    return ~reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in S.CONTENT_COLUMNS])


def _dedup(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct content (nulls equal), keeping the lowest line_id and
    counting how many raw rows it stands for.  ``carry`` columns must be functions
    of the content (such as a storage bucket) and pass through."""
    # The kept line and its file are separate aggregates: where a plan does not
    # use export_file, Catalyst drops the second one and the grouping runs as a
    # hash aggregate on fixed-width buffers.
    grouped = rows.groupBy(*S.CONTENT_COLUMNS, *carry).agg(
        F.min("line_id").alias("_keep_line"),
        F.min_by("export_file", F.struct("line_id", "export_file")).alias("_keep_file"),
        F.count(F.lit(1)).alias("_copies"),
    )
    return grouped.select(
        F.col("_keep_line").alias("line_id"),
        F.col("_keep_file").alias("export_file"),
        *S.CONTENT_COLUMNS,
        *carry,
        "_copies",
    )


# Lines per block of the forward fill: line_id values are numbered per export
# file, so one block holds at most this many consecutive lines of any order.
FILL_BLOCK = 1 << 16


def _forward_fill(rows: DataFrame, cols=S.FORWARD_FILLED, block: int = FILL_BLOCK) -> DataFrame:
    """Each null order field takes the value of the nearest earlier line of its order.

    Orders are cut into blocks of ``line_id`` (``line_id div block``) and filled per
    block; the value a block inherits from the blocks before it is joined back from a
    table of block ends.  Lines without an order number have no order to fill from:
    they pass through the same blocks unchanged.
    """
    blocked = rows.withColumn("_block", F.expr(f"line_id div {int(block)}"))
    inside = Window.partitionBy("order_name", "_block").orderBy("line_id")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = F.col("order_name").isNotNull()

    def filled(c: str) -> F.Column:
        return F.when(named, F.last(c, ignorenulls=True).over(running)).otherwise(F.col(c)).alias(c)

    local = blocked.select(
        *[filled(c) if c in cols else F.col(c) for c in blocked.columns],
        (named & F.lead("line_id").over(inside).isNull()).alias("_block_end"),
    )
    before = Window.partitionBy("order_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inherited = local.where("_block_end").select(
        "order_name", "_block", *[F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols]
    )
    inherited = inherited.where(reduce(lambda a, b: a | b, [F.col(f"_in_{c}").isNotNull() for c in cols]))
    joined = local.join(inherited, ["order_name", "_block"], "left")
    return joined.select(
        *[(F.coalesce(F.col(c), F.col(f"_in_{c}")).alias(c) if c in cols else F.col(c)) for c in rows.columns]
    )


# Lines that one task sorts in memory.
TASK_LINES = 1 << 16


def _divided(raw: DataFrame, block: int) -> tuple[DataFrame, DataFrame | None, int]:
    """The rows with content: those of orders of up to ``block`` lines, dealt out by order, and those of larger orders, None if there are none.

    The first are dealt out in parts of about ``TASK_LINES``, so that sorting a part needs no disk; the number of parts comes last.

    Rows without an order number count as one order.  At most one order in ``block`` rows is large, so their names are few.
    """
    sizes = raw.groupBy("order_name").agg(F.count(F.lit(1)).alias("n"))
    lines, found = sizes.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > block, F.struct("order_name")))).first()
    names = [r["order_name"] for r in found]
    rows = raw.where(~is_empty_row(raw))
    parts = max((lines or 0) // TASK_LINES, raw.sparkSession.sparkContext.defaultParallelism)
    if not names:
        return rows.repartition(parts, "order_name"), None, parts
    named = F.col("order_name").isin([n for n in names if n is not None])
    large = F.when(F.col("order_name").isNull(), F.lit(None in names)).otherwise(named)
    return rows.where(~large).repartition(parts, "order_name"), rows.where(large), parts


def _dedup_in_orders(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The same rows as ``_dedup``, from rows dealt out by order."""
    # The hash comes first, so that sorting compares whole contents of equal rows only.
    content = [c for c in S.CONTENT_COLUMNS if c != "order_name"]
    alike = Window.partitionBy("order_name", "_hash", *content).orderBy("line_id", "export_file")
    every = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = rows.withColumn("_hash", F.xxhash64(*content)).select(
        F.min("line_id").over(every).alias("line_id"),
        "export_file",
        *S.CONTENT_COLUMNS,
        *carry,
        F.count(F.lit(1)).over(every).alias("_copies"),
        F.row_number().over(alike).alias("_nth"),
    )
    return numbered.where("_nth = 1").drop("_nth")


def _fill_in_orders(rows: DataFrame, cols=S.FORWARD_FILLED) -> DataFrame:
    """The same rows as ``_forward_fill``, with each order in one window."""
    running = Window.partitionBy("order_name").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = F.col("order_name").isNotNull()
    filled = {c: F.when(named, F.last(c, ignorenulls=True).over(running)).otherwise(F.col(c)).alias(c) for c in cols}
    return rows.select(*[filled.get(c, F.col(c)) for c in rows.columns])


def _features(rows: DataFrame) -> DataFrame:
    """Standardise, fill and derive the cleaned columns in one projection."""
    notes = F.coalesce(F.col("note_attributes"), F.lit(""))
    first_touch = text.attribute_value(notes, "pb_first_touch_brand")
    derived = {
        "email": text.pseudonymise(F.col("email")),
        "discount_code": F.coalesce(F.col("discount_code"), F.lit(S.NO_DISCOUNT_CODE)),
        "discount_amount": F.coalesce(F.col("discount_amount"), F.lit(0).cast(S.MONEY)),
        "refunded_amount": F.coalesce(F.col("refunded_amount"), F.lit(0).cast(S.MONEY)),
        "accepts_marketing": text.yes_no(F.col("accepts_marketing")),
        "vendor": text.standardise_label(F.col("vendor")),
        "tags": F.coalesce(F.col("tags"), F.lit("")),
        "note_attributes": notes,
        "notes": F.coalesce(F.col("notes"), F.lit("")),
    }
    extra = [
        (F.col("lineitem_quantity").cast("decimal(10,0)") * F.col("lineitem_price")).cast(S.MONEY_SUM).alias("gross_revenue"),
        text.is_gift(F.col("lineitem_name")).alias("is_gratis"),
        first_touch.alias("first_touch_brand"),
        text.attribute_value(notes, "pb_last_touch_brand").alias("last_touch_brand"),
        first_touch.isNotNull().alias("has_attribution"),
    ]
    base = [derived[f.name].alias(f.name) if f.name in derived else F.col(f.name) for f in S.ORDER_LINES.fields]
    known = {f.name for f in S.ORDER_LINES.fields}
    return rows.select(*base, *extra, *[c for c in rows.columns if c not in known])


def clean_by_order(raw: DataFrame, carry: tuple[str, ...] = (), fill_block: int = FILL_BLOCK) -> tuple[DataFrame, DataFrame | None, int]:
    """Cleaned line items plus ``_copies``, the number of raw rows each one replaces.

    Returns the lines of orders of up to ``fill_block`` lines, which lie in one part for each order, the lines of larger orders (None
    if there are none) and the number of parts.
    """
    rows, large, parts = _divided(raw, fill_block)
    cleaned = _features(_fill_in_orders(_dedup_in_orders(rows, carry)))
    return cleaned, None if large is None else _features(_forward_fill(_dedup(large, carry), block=fill_block)), parts


def clean_with_copies(raw: DataFrame, carry: tuple[str, ...] = (), fill_block: int = FILL_BLOCK) -> DataFrame:
    """All rows of ``clean_by_order`` in one table."""
    cleaned, large, _ = clean_by_order(raw, carry, fill_block)
    return cleaned if large is None else cleaned.unionByName(large)


def clean_line_items(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw export rows → cleaned line items, one row per kept line.

    Drops empty rows and exact duplicates (keeping the lowest line_id), forward-
    fills the order fields within each order by line_id, standardises the vendor,
    fills defaults, pseudonymises e-mails and adds gross revenue, the gift flag
    and first/last-touch attribution.
    """
    return clean_with_copies(raw, carry).drop("_copies")


def cleaning_report(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Row counts through the cleaning steps, in one pass over raw and cleaned rows.

    ``cleaned`` are the cleaned line items of ``raw`` where they are stored already.
    """
    loaded = raw.select(
        F.lit(1).alias("loaded"),
        is_empty_row(raw).cast("int").alias("empty"),
        F.lit(0).alias("kept"),
        F.lit(0).alias("missing_paid"),
    )
    kept = (clean_line_items(raw) if cleaned is None else cleaned).select(
        F.lit(0).alias("loaded"),
        F.lit(0).alias("empty"),
        F.lit(1).alias("kept"),
        F.col("paid_at").isNull().cast("int").alias("missing_paid"),
    )
    agg = loaded.unionByName(kept).agg(
        F.sum("loaded").cast("bigint").alias("rows_loaded"),
        F.sum("empty").cast("bigint").alias("empty_rows"),
        (F.sum("loaded") - F.sum("empty") - F.sum("kept")).cast("bigint").alias("duplicate_rows"),
        F.sum("kept").cast("bigint").alias("rows_kept"),
        F.sum("missing_paid").cast("bigint").alias("missing_paid_at"),
    )
    return agg.select(
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("empty_rows", F.lit(0)).cast("bigint").alias("empty_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (F.coalesce("empty_rows", F.lit(0)) + F.coalesce("duplicate_rows", F.lit(0))).cast("bigint").alias("rows_removed"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce("missing_paid_at", F.lit(0)).cast("bigint").alias("missing_paid_at"),
        F.lit(len(S.CLEAN_LINE_ITEMS.fields)).alias("columns"),
    )


def duplicate_lines_by_file(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Per export file: rows, empty rows, duplicates dropped from it, kept rows.

    The file holding the lowest line_id of each content keeps one row.  ``cleaned`` are the cleaned line items of ``raw`` where they are
    stored already.
    """
    per_file = raw.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_empty_row(raw)).alias("empty_rows")
    )
    if cleaned is None:
        rows, large, _ = _divided(raw, FILL_BLOCK)
        cleaned = _dedup_in_orders(rows).select("export_file")
        if large is not None:
            cleaned = cleaned.union(_dedup(large).select("export_file"))
    kept = cleaned.groupBy("export_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    out = per_file.join(kept, "export_file", "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0))
    return out.select(
        "export_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("empty_rows").cast("bigint").alias("empty_rows"),
        (F.col("rows") - F.col("empty_rows") - kept_rows).cast("bigint").alias("duplicate_rows"),
        kept_rows.cast("bigint").alias("kept_rows"),
    )


def vendor_spelling_audit(raw: DataFrame) -> DataFrame:
    """Each raw vendor spelling (exact text) with its standardised label and line count."""
    rows = raw.where(~is_empty_row(raw))
    counts = rows.groupBy(F.col("vendor").alias("raw_vendor")).agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "raw_vendor",
        text.standardise_label(F.col("raw_vendor")).alias("vendor_label"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


# ---------------------------------------------------------------- reference SQL
_WS = text.WHITESPACE
_WSC = text.WHITESPACE_CHARS
_EMPTY = " AND ".join(f"{c} IS NULL" for c in S.CONTENT_COLUMNS)
_CONTENT = ", ".join(S.CONTENT_COLUMNS)
_FILLED = ",\n    ".join(
    (
        f"CASE WHEN order_name IS NULL THEN {c} ELSE last_value({c} IGNORE NULLS) OVER w END AS {c}"
        if c in S.FORWARD_FILLED
        else c
    )
    for c in S.CONTENT_COLUMNS
)

CLEAN_LINE_ITEMS_SQL = compose(
    f"""SELECT line_id, export_file, order_name,
    CASE WHEN email IS NULL OR regexp_matches(email, '^{_WS}*$') THEN email
         ELSE substr(sha256(email), 1, 12) END AS email,
    created_at, paid_at, financial_status, cancelled_at, subtotal, total,
    coalesce(discount_code, 'NO_DISCOUNT') AS discount_code,
    coalesce(discount_amount, 0)::DECIMAL(18,2) AS discount_amount,
    coalesce(refunded_amount, 0)::DECIMAL(18,2) AS refunded_amount,
    CASE accepts_marketing WHEN 'yes' THEN true WHEN 'no' THEN false END AS accepts_marketing,
    source,
    regexp_replace(
      regexp_replace(
        lower(regexp_replace(coalesce(vendor, 'nan'), '^{_WS}+|{_WS}+$', '', 'g')),
        '[^\\p{{L}}\\p{{N}}_{_WSC}]', '', 'g'),
      '{_WS}+', '_', 'g') AS vendor,
    lineitem_name, lineitem_quantity, lineitem_price, lineitem_sku,
    billing_country, billing_city, shipping_country,
    coalesce(tags, '') AS tags,
    coalesce(note_attributes, '') AS note_attributes,
    coalesce(notes, '') AS notes,
    payment_id,
    (lineitem_quantity::DECIMAL(38,0) * lineitem_price)::DECIMAL(38,2) AS gross_revenue,
    coalesce(lineitem_name ILIKE '%gratis%', false) AS is_gratis,
    nullif(regexp_extract(note_attributes, 'pb_first_touch_brand:{_WS}*([^\\n]*)', 1), '') AS first_touch_brand,
    nullif(regexp_extract(note_attributes, 'pb_last_touch_brand:{_WS}*([^\\n]*)', 1), '') AS last_touch_brand,
    coalesce(regexp_extract(note_attributes, 'pb_first_touch_brand:{_WS}*([^\\n]*)', 1), '') <> '' AS has_attribution
FROM filled""",
    ("nonempty", f"SELECT * FROM order_lines WHERE NOT ({_EMPTY})"),
    (
        "dedup",
        f"SELECT min(line_id) AS line_id, arg_min(export_file, line_id) AS export_file, {_CONTENT}, count(*) AS copies\n"
        f"FROM nonempty GROUP BY {_CONTENT}",
    ),
    (
        "filled",
        f"SELECT line_id, export_file, copies,\n    {_FILLED}\nFROM dedup\n"
        "WINDOW w AS (PARTITION BY order_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    ),
)

CLEANING_REPORT_SQL = compose(
    f"""SELECT
    (SELECT count(*) FROM order_lines) AS rows_loaded,
    (SELECT count(*) FROM order_lines WHERE {_EMPTY}) AS empty_rows,
    (SELECT coalesce(sum(copies - 1), 0) FROM dedup)::BIGINT AS duplicate_rows,
    ((SELECT count(*) FROM order_lines WHERE {_EMPTY}) + (SELECT coalesce(sum(copies - 1), 0) FROM dedup))::BIGINT AS rows_removed,
    (SELECT count(*) FROM clean) AS rows_kept,
    (SELECT count(*) FROM clean WHERE paid_at IS NULL) AS missing_paid_at,
    {len(S.CLEAN_LINE_ITEMS.fields)} AS columns""",
    ("nonempty", f"SELECT * FROM order_lines WHERE NOT ({_EMPTY})"),
    ("dedup", f"SELECT {_CONTENT}, count(*) AS copies FROM nonempty GROUP BY {_CONTENT}"),
    ("clean", CLEAN_LINE_ITEMS_SQL),
)

DUPLICATE_LINES_BY_FILE_SQL = compose(
    f"""SELECT f.export_file, f.rows, f.empty_rows,
       coalesce(d.duplicate_rows, 0)::BIGINT AS duplicate_rows,
       (f.rows - f.empty_rows - coalesce(d.duplicate_rows, 0))::BIGINT AS kept_rows
FROM (SELECT export_file, count(*) AS rows, count(*) FILTER (WHERE {_EMPTY}) AS empty_rows
      FROM order_lines GROUP BY export_file) f
LEFT JOIN (SELECT export_file, count(*) AS duplicate_rows FROM ranked WHERE rn > 1 GROUP BY export_file) d
USING (export_file)""",
    (
        "ranked",
        f"SELECT export_file, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY line_id) AS rn\n"
        f"FROM order_lines WHERE NOT ({_EMPTY})",
    ),
)

VENDOR_SPELLING_AUDIT_SQL = f"""SELECT vendor AS raw_vendor,
    regexp_replace(
      regexp_replace(
        lower(regexp_replace(coalesce(vendor, 'nan'), '^{_WS}+|{_WS}+$', '', 'g')),
        '[^\\p{{L}}\\p{{N}}_{_WSC}]', '', 'g'),
      '{_WS}+', '_', 'g') AS vendor_label,
    count(*) AS line_count
FROM order_lines WHERE NOT ({_EMPTY})
GROUP BY vendor"""
