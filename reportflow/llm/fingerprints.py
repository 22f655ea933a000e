"""Text fingerprints that can be diffed to find the paragraphs that changed between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into one cell in each of three rows. Subtracting
two tables cancels all shared paragraphs. A digest can be recovered from a *pure* cell, which holds
only that digest, and removing it from its other cells exposes more pure cells: this is *peeling*.
If peeling stalls, the difference exceeds the table's capacity and is retried with wider tables.

Sketching and decoding use only column expressions, so they run in the JVM without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    lit,
    lower,
    pmod,
    raise_error,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reportflow.llm.columns import bind, select_id_and_text, indexes, null_to_empty

# Cells per fingerprint row. Three rows of eight can usually decode about a dozen differences.
WIDTH = 8
PARAGRAPH_BREAK = r"[\n\r]"
# For texts with line breaks stripped, where any edit would otherwise change the only paragraph.
SENTENCE_BREAK = r"[\n\r]|(?<=[.!?])[ \t]"

_ROWS = 3
_DIGESTS = "array<bigint>"
_CELL = "struct<count: bigint, digest: bigint, check: bigint>"


def paragraphs(text: str | Column, separator: str = PARAGRAPH_BREAK) -> Column:
    """Return the distinct non-blank paragraphs of a text, trimmed of spaces and tabs."""
    parts = transform(
        split(null_to_empty(text), separator), lambda p: btrim(p, lit(" \t"))
    )
    return array_distinct(array_remove(parts, ""))


def paragraph_digests(text: str | Column, separator: str = PARAGRAPH_BREAK) -> Column:
    """Return a 64-bit digest per distinct paragraph, or an empty array for null or blank text."""
    return transform(paragraphs(text, separator), lambda paragraph: xxhash64(paragraph))


def build_sketch(text: str | Column, separator: str = PARAGRAPH_BREAK) -> Column:
    """Build a struct of a text's IBLT ``cells`` and the ``digests`` needed to build wider tables.

    The table is independent of paragraph order and duplicate paragraphs.
    """

    def to_sketch(digests: Column) -> Column:
        cells = _table(_singleton_cells(digests, 1), lit(WIDTH))
        return struct(digests.alias("digests"), cells.alias("cells"))

    return bind(paragraph_digests(text, separator), to_sketch)


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch's table to a string whose length is bounded regardless of text size."""

    def serialize_cell(cell: Column) -> Column:
        fields = (F.hex(cell[name]) for name in ("count", "digest", "check"))
        return when(cell["count"] != 0, concat_ws(".", *fields)).otherwise("")

    return lower(array_join(transform(sketch["cells"], serialize_cell), "-"))


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two serialized fingerprints without the original texts.

    Returns the ``removed`` and ``added`` digests, and whether decoding was ``complete``.
    """

    def parse_cell(encoded: Column) -> Column:
        fields = (split_part(encoded, lit("."), lit(n)) for n in (1, 2, 3))
        return struct(*(conv(concat(lit("0"), f), 16, -10) for f in fields)).cast(_CELL)

    tables = (transform(split(encoded, "-"), parse_cell) for encoded in (old, new))
    return _peel(_subtract_tables(*tables), lit(WIDTH))


def sketch_difference(old: Column, new: Column) -> Column:
    """Diff two sketches, returning all ``removed`` and ``added`` digests and their ``likeness``.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both texts are blank.
    """

    def compare(pair: Column) -> Column:
        before = pair[0]["digests"]
        after = pair[1]["digests"]
        # The difference in paragraph counts is a lower bound on the number of changes.
        initial_width = greatest(lit(2 * WIDTH), F.abs(size(before) - size(after)))

        def decode(width: Column) -> Column:
            entries = concat(_singleton_cells(before, 1), _singleton_cells(after, -1))
            return _peel(_table(entries, width), width)

        def retry(diff: Column, doublings: Column) -> Column:
            width = call_function("shiftleft", initial_width, doublings)
            return when(diff["complete"], diff).otherwise(bind(width, decode))

        def summarize(diff: Column) -> Column:
            shared = size(before) - size(diff["removed"])
            similarity = try_divide(shared, size(before) + size(diff["added"]))
            result = struct(
                diff["removed"].alias("removed"),
                diff["added"].alias("added"),
                coalesce(similarity, lit(1.0)).alias("likeness"),
            )
            return when(diff["complete"], result).otherwise(
                raise_error("Peeling is stuck.")
            )

        initial_diff = _peel(
            _subtract_tables(pair[0]["cells"], pair[1]["cells"]), lit(WIDTH)
        )
        return aggregate(indexes(lit(24)), initial_diff, retry, summarize)

    return bind(array(old, new), compare)


def compare_versions(
    old: DataFrame,
    new: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    separator: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Diff each document across two snapshots, shuffling digests and cells instead of text.

    Returns the id, ``old_fingerprint``, ``new_fingerprint`` and the ``sketch_difference`` fields.
    Null texts and documents missing from one side are treated as empty. Rows with null ids cannot
    be joined and are dropped. For duplicate ids, the row whose digests sort first is used. Other
    columns are ignored. Paragraphs are split on the ``separator`` regex.
    """

    def build_sketches(docs: DataFrame, name: str) -> DataFrame:
        texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
        sketches = texts.select("id", build_sketch("text", separator).alias(name))
        return sketches.groupBy("id").agg(F.min(name))

    empty_sketch = build_sketch(lit(""))
    joined = (
        build_sketches(old, "old")
        .join(build_sketches(new, "new"), "id", "full")
        .toDF("id", "old", "new")
    )
    joined = joined.withColumns(
        {name: coalesce(name, empty_sketch) for name in ("old", "new")}
    )
    return joined.withColumn(
        "change", sketch_difference(col("old"), col("new"))
    ).select(
        col("id").alias(id_col),
        fingerprint(col("old")).alias("old_fingerprint"),
        fingerprint(col("new")).alias("new_fingerprint"),
        "change.*",
    )


def _checksum(digest: Column) -> Column:
    """Return the secondary hash that distinguishes pure cells from cells with several digests."""
    return xxhash64(digest)


def _singleton_cells(digests: Column, sign: int) -> Column:
    """Wrap each digest in its own cell, with ``sign`` 1 to insert it or -1 to delete it."""
    return transform(digests, lambda d: struct(lit(sign), d, _checksum(d)).cast(_CELL))


def _combine_cells(a: Column, b: Column, sign: int = 1) -> Column:
    return struct(
        (a["count"] + sign * b["count"]).alias("count"),
        a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
        a["check"].bitwiseXOR(b["check"]).alias("check"),
    )


def _subtract_tables(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda x, y: _combine_cells(x, y, -1))


def _table(entries: Column, width: Column) -> Column:
    """Build the cells of an IBLT containing ``entries``.

    Each placement is packed into a long: the cell index in the high 32 bits and the 1-based entry
    index in the low 32 bits. Sorting them with one sentinel per cell puts each cell's entries
    between two consecutive sentinels.
    """
    radix, num_cells = 2**32, width * _ROWS
    empty_cell = struct(lit(0), lit(0), lit(0)).cast(_CELL)

    def build(items: Column) -> Column:
        def place_in_row(row: int) -> Column:
            def encode_placement(entry: Column, i: Column) -> Column:
                cell = row * width + pmod(xxhash64(entry["digest"], lit(row)), width)
                return cell * radix + i + 1

            return transform(items, encode_placement)

        def add_entry(cell: Column, placement: Column) -> Column:
            return _combine_cells(
                cell, element_at(items, (placement % radix).cast("int"))
            )

        def group_by_cell(placements: Column) -> Column:
            def aggregate_cells(bounds: Column) -> Column:
                def aggregate_cell(i: Column) -> Column:
                    segment = F.slice(
                        placements, bounds[i] + 2, bounds[i + 1] - bounds[i] - 1
                    )
                    return aggregate(segment, empty_cell, add_entry)

                return transform(indexes(num_cells), aggregate_cell)

            offsets = F.filter(
                indexes(size(placements)), lambda i: placements[i] % radix == 0
            )
            return bind(offsets, aggregate_cells)

        sentinels = sequence(lit(0), num_cells * radix, lit(radix))
        return bind(
            sort_array(concat(sentinels, *map(place_in_row, range(_ROWS)))),
            group_by_cell,
        )

    return bind(entries, build)


def _peel(cells: Column, width: Column) -> Column:
    """Decode an IBLT by removing the digests of all pure cells each round until none remain."""

    def find_pure_digests(table: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                cell["check"] == _checksum(cell["digest"])
            )

        return array_distinct(F.filter(table, is_pure)["digest"])

    def build_state(table: Column, removed: Column, added: Column) -> Column:
        return bind(
            table,
            lambda remaining: struct(
                remaining.alias("cells"),
                find_pure_digests(remaining, 1).alias("lone_removed"),
                find_pure_digests(remaining, -1).alias("lone_added"),
                removed.alias("removed"),
                added.alias("added"),
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        removed = state["lone_removed"]
        added = state["lone_added"]
        peeled = _table(
            concat(_singleton_cells(removed, 1), _singleton_cells(added, -1)), width
        )
        next_state = build_state(
            _subtract_tables(state["cells"], peeled),
            concat(state["removed"], removed),
            concat(state["added"], added),
        )
        return when(size(removed) + size(added) > 0, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        complete = forall(
            state["cells"], lambda c: (c["count"] == 0) & (c["check"] == 0)
        )
        decoded = (sort_array(state[name]).alias(name) for name in ("removed", "added"))
        return struct(*decoded, complete.alias("complete"))

    empty = array().cast(_DIGESTS)
    # Each round permanently empties a cell, so the cell count bounds the number of rounds.
    return aggregate(
        indexes(width * _ROWS), build_state(cells, empty, empty), peel_once, finish
    )
