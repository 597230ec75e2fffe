"""Document fingerprints for paragraph-level diffs, using only built-in Spark functions.

A fingerprint is a serialized sketch: an invertible Bloom lookup table (IBLT) of the digests of a
text's distinct, non-empty paragraphs (Eppstein et al., "What's the Difference?", 2011). Each digest
is hashed to one cell in each of three rows. A cell stores its digest count, the XOR of its digests
and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs. The result
is decoded by peeling: a pure cell (one with a single digest) yields that digest, and removing it
from its other cells can make those pure too.

Sketches are sparse arrays of non-empty cells, so cost scales with paragraph count, not width.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.llm.rows import unpack_row

SKETCH_DEPTH = 3
SKETCH_WIDTH = 8
PARAGRAPH_BREAK = r"[\r\n]+"

_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 40
# Peeling that needs more steps is likely to fail, so retrying with a wider sketch is faster.
_PEELING_STEPS = 16
_DIFFERENCE_SCHEMA = (
    "struct<width: bigint, found: array<struct<digest: bigint, count: int>>>"
)


def paragraph_digests(text: Column, separator: str = PARAGRAPH_BREAK) -> Column:
    """Return the XXH64 hash of each distinct paragraph, or an empty array for null or empty text."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(
    text: Column, width: int = SKETCH_WIDTH, separator: str = PARAGRAPH_BREAK
) -> Column:
    """Return the serialized sketch of a text, bounded at ``SKETCH_DEPTH * width`` cells."""
    return _serialize_sketch(
        _table(paragraph_digests(text, separator), _bigint_lit(width)), width
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Decode the ``removed`` and ``added`` digests from two stored fingerprints, without the texts.

    Returns null if either input is null, their widths differ, or too many paragraphs differ (about
    twice the width). Larger differences require wider fingerprints.
    """

    def decode_diff(width: Column) -> Column:
        decoded = _peel_sketch(
            _subtract_sketches(_parse_sketch(old), _parse_sketch(new)), width
        )
        return _let(
            decoded,
            lambda diff: F.when(
                diff.isNotNull(), F.struct(*_split_removed_added(diff.found))
            ),
        )

    old_width, new_width = (
        F.substring_index(serialized, ":", 1).cast("bigint")
        for serialized in (old, new)
    )
    return F.when(old_width == new_width, _let(old_width, decode_diff))


def compare_versions(
    df: DataFrame,
    text_col: str,
    versions: dict[str, str],
    width: int = SKETCH_WIDTH,
    separator: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add the ``fingerprint`` of a text and a diff struct for each other version in the same row.

    ``versions`` maps each output struct name to the text column to compare. Each struct contains
    that version's ``fingerprint``, the sorted digests of ``removed`` and ``added`` paragraphs, the
    ``width`` at which decoding succeeded, and ``likeness``, the Jaccard similarity of the paragraph
    sets. Each time peeling fails, it is retried at four times the width. Null is treated as empty,
    and two texts without paragraphs have a similarity of 1.
    """
    text_cols = [text_col, *versions.values()]
    digest_cols = [f"digests_{i}" for i in range(len(text_cols))]
    sketch_cols = [f"table_{i}" for i in range(len(text_cols))]
    sketches_df = df.select(
        F.struct("*").alias("row"),
        *(
            paragraph_digests(column(src), separator).alias(dst)
            for src, dst in zip(text_cols, digest_cols)
        ),
    ).withColumns(
        {
            dst: _table(F.col(src), _bigint_lit(width))
            for src, dst in zip(digest_cols, sketch_cols)
        }
    )

    def diff_version(i: int) -> Column:
        old_digests = F.col(digest_cols[0])
        new_digests = F.col(digest_cols[i])
        initial_diff = _peel_sketch(
            _subtract_sketches(F.col(sketch_cols[0]), F.col(sketch_cols[i])),
            _bigint_lit(width),
        )
        return _let(
            _decode_with_retries(initial_diff, old_digests, new_digests, width),
            lambda diff: F.struct(
                _serialize_sketch(F.col(sketch_cols[i]), width).alias("fingerprint"),
                *_split_removed_added(diff.found),
                diff.width.alias("width"),
                _jaccard_similarity(
                    F.size(old_digests) + F.size(new_digests), F.size(diff.found)
                ).alias("likeness"),
            ),
        )

    new_fields = F.struct(
        _serialize_sketch(F.col(sketch_cols[0]), width).alias("fingerprint"),
        *(diff_version(i).alias(name) for i, name in enumerate(versions, 1)),
    )
    return unpack_row(sketches_df.select("row", new_fields.alias("added")))


def _decode_with_retries(
    initial_diff: Column, old_digests: Column, new_digests: Column, width: int
) -> Column:
    """Return the first successfully decoded diff, retrying at increasing widths."""
    retry_widths = []
    while (width := width * _WIDTH_GROWTH_FACTOR) <= _MAX_WIDTH:
        retry_widths.append(_bigint_lit(width))

    def retry_decode(diff: Column, retry_width: Column) -> Column:
        exceeds_capacity = (
            F.abs(F.size(old_digests) - F.size(new_digests))
            > SKETCH_DEPTH * retry_width
        )
        # Sketches are linear, so sketching the digests with opposite signs gives their difference.
        cells = _sum_cells(
            _hash_to_cells(
                F.concat(
                    _to_signed_items(old_digests, 1), _to_signed_items(new_digests, -1)
                ),
                retry_width,
            )
        )
        skip_retry = diff.isNotNull() | exceeds_capacity
        return F.when(skip_retry, diff).otherwise(_peel_sketch(cells, retry_width))

    return F.aggregate(F.array(*retry_widths), initial_diff, retry_decode)


def _peel_sketch(cells: Column, width: Column) -> Column:
    """Decode a sketch into its width and the signed digests ``found``, or null if cells remain."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell.checksum == F.xxhash64(cell.digest))

    def extract_pure_items(remaining: Column) -> Column:
        pure_cells = F.filter(remaining, is_pure)
        return F.array_distinct(
            F.transform(
                pure_cells, lambda cell: _item_struct(cell.digest, cell["count"])
            )
        )

    def build_state(remaining: Column, found: Column) -> Column:
        return F.struct(
            remaining.alias("cells"),
            found.alias("found"),
            extract_pure_items(remaining).alias("next"),
        )

    def peel_step(state: Column, _: Column) -> Column:
        negated_items = F.transform(
            state["next"], lambda item: _item_struct(item.digest, -item["count"])
        )
        remaining = _sum_cells(
            F.concat(state.cells, _hash_to_cells(negated_items, width))
        )
        next_state = _let(
            remaining,
            lambda sketch: build_state(sketch, F.concat(state.found, state["next"])),
        )
        return F.when(F.size(state["next"]) == 0, state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        return F.when(
            F.size(state.cells) == 0,
            F.struct(width, state.found).cast(_DIFFERENCE_SCHEMA),
        )

    empty_items = F.array().cast("array<struct<digest: bigint, count: int>>")
    initial_state = _let(cells, lambda sketch: build_state(sketch, empty_items))
    return F.aggregate(
        F.lit(list(range(_PEELING_STEPS))), initial_state, peel_step, finalize
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells(_hash_to_cells(_to_signed_items(digests, 1), width))


def _subtract_sketches(left: Column, right: Column) -> Column:
    negated = F.transform(
        right,
        lambda cell: _cell_struct(
            cell.place, -cell["count"], cell.digest, cell.checksum
        ),
    )
    return _sum_cells(F.concat(left, negated))


def _hash_to_cells(items: Column, width: Column) -> Column:
    """Hash each signed digest to one unmerged cell per sketch row."""

    def build_cells(item: Column) -> Column:
        buckets = (
            F.pmod(F.xxhash64(item.digest, width + row), width) + row * width
            for row in range(SKETCH_DEPTH)
        )
        checksum = F.xxhash64(item.digest)
        return F.array(
            *(
                _cell_struct(bucket, item["count"], item.digest, checksum)
                for bucket in buckets
            )
        )

    return F.flatten(F.transform(items, build_cells))


def _sum_cells(cells: Column) -> Column:
    """Sort and merge cells by bucket (``place``), dropping those that cancel to zero."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(cell[name]) for name in ("digest", "checksum")
        )
        return _cell_struct(acc.place, acc["count"] + cell["count"], digest, checksum)

    def aggregate_by_bucket(sorted_cells: Column) -> Column:
        def mark_bucket_end(cell: Column, i: Column) -> Column:
            return F.when(~F.get(sorted_cells, i + 1).place.eqNullSafe(cell.place), i)

        def sum_buckets(end_indices: Column) -> Column:
            def sum_bucket(end_index: Column, i: Column) -> Column:
                start_index = F.coalesce(F.get(end_indices, i - 1) + 1, F.lit(0))
                preceding_cells = F.slice(
                    sorted_cells, start_index + 1, end_index - start_index
                )
                return F.aggregate(
                    preceding_cells, F.get(sorted_cells, end_index), merge_cells
                )

            return F.transform(end_indices, sum_bucket)

        return _let(
            F.filter(
                F.transform(sorted_cells, mark_bucket_end), lambda i: i.isNotNull()
            ),
            sum_buckets,
        )

    sums = _let(F.sort_array(cells), aggregate_by_bucket)
    return F.filter(
        sums,
        lambda cell: (cell["count"] != 0) | (cell.digest != 0) | (cell.checksum != 0),
    )


def _serialize_sketch(sketch: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        decimal_fields = (cell.place.cast("string"), cell["count"].cast("string"))
        return F.concat_ws(
            ".", *decimal_fields, F.hex(cell.digest), F.hex(cell.checksum)
        )

    return F.concat(
        F.lit(f"{width}:"), F.array_join(F.transform(sketch, serialize_cell), ",")
    )


def _parse_sketch(serialized: Column) -> Column:
    def parse_cell(parts: Column) -> Column:
        digest, checksum = (F.conv(parts[i], 16, -10).cast("bigint") for i in (2, 3))
        return _cell_struct(
            parts[0].cast("bigint"), parts[1].cast("int"), digest, checksum
        )

    cells = F.array_remove(F.split(F.substring_index(serialized, ":", -1), ","), "")
    return F.transform(
        F.transform(cells, lambda cell: F.split(cell, r"\.")), parse_cell
    )


def _split_removed_added(items: Column) -> list[Column]:
    def select_digests(sign: int) -> Column:
        return F.sort_array(F.filter(items, lambda item: item["count"] == sign).digest)

    return [select_digests(1).alias("removed"), select_digests(-1).alias("added")]


def _jaccard_similarity(total_count: Column, diff_count: Column) -> Column:
    return F.coalesce(
        F.try_divide(total_count - diff_count, total_count + diff_count), F.lit(1.0)
    )


def _to_signed_items(digests: Column, sign: int) -> Column:
    return F.transform(digests, lambda digest: _item_struct(digest, F.lit(sign)))


def _item_struct(digest: Column, count: Column) -> Column:
    return F.struct(digest.alias("digest"), count.alias("count"))


def _cell_struct(
    bucket: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {"place": bucket, "count": count, "digest": digest, "checksum": checksum}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does not guarantee this in lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def _bigint_lit(value: int) -> Column:
    return F.lit(value).cast("bigint")
