"""Deduplicate blocks of lines that a document shares with an earlier document.

For each of its rare lines and each minimal run of lines long enough to remove, a document is
paired with only the earliest document containing it, so n copies produce n - 1 pairs. Each pair
is aligned by patience diff on line hashes, and the matching blocks are removed from the later
document. A single diff only finds matches in the same order, so it is repeated on the unmatched
runs to find blocks that were moved or duplicated. The earliest occurrence of a line is always
kept.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from churnledger.llm.tasks import Batches, map_batches, salt, settle, select_texts

_WHITE_SPACE = " \t\n\v\f\r"
_PAIR_BATCH_SIZE = 512
_SECTION_BATCH_SIZE = 1024
_RUN_SCHEMA = "doc_id long, section int, hash long, is_block boolean"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for pairing documents and removing their shared blocks.

    A line is rare if it occurs in at most `rare_documents` documents, and one shared rare line is
    enough to pair two documents. A block is removed if it has at least `block_chars` characters or
    spans the whole document, since shorter blocks can match by chance. Such a block also pairs
    documents, regardless of how many contain it or its lines.

    Long documents are aligned in sections of `section_lines`, each with its two adjacent sections,
    so that a document in many pairs is not shuffled in full for every pair.
    """

    rare_documents: int = 16
    block_chars: int = 50
    section_lines: int = 256

    @property
    def section_length(self) -> int:
        """The number of non-blank lines per section, enough for a block to end in the next one."""
        return max(self.section_lines, self.block_chars)


def remove_shared_blocks(
    docs: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Remove blocks shared with earlier documents and report the removed lines.

    Returns `doc_id`, `n_lines`, `n_removed`, `removed_lines` and `text` for each row of `docs`.

    Lines are split on line feeds, numbered from 1 and trimmed before comparison. Blank lines are
    ignored during alignment and removed only inside a block. A null text is treated as one empty
    line. Lines that repeat only within a single document are kept.
    """
    return _with_deduplicated_text(select_texts(docs), rule).drop("row")


def drop_shared_blocks(docs: DataFrame, rule: OverlapRule = OverlapRule()) -> DataFrame:
    """Deduplicate `text`, preserving all columns and dropping documents that lose every line."""
    deduplicated = _with_deduplicated_text(
        docs.where(F.col("doc_id").isNotNull()), rule
    )
    is_unchanged = F.col("n_removed") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(F.col("text"))
    should_keep = is_unchanged | (F.btrim("text", F.lit(_WHITE_SPACE)) != "")
    # Use a generator because a filter would be pushed down and compute the text twice.
    return deduplicated.select(
        F.inline(F.when(should_keep, F.array(F.col("row").withField("text", text))))
    )


def patience_diff(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Return the matching index pairs of two sequences, ascending in both.

    The common prefix and suffix are matched first. Among the remaining items that are unique on
    both sides, the longest common subsequence is matched, and the gaps between those anchors are
    then aligned the same way.
    """
    matched = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        i, i_stop, j, j_stop = gaps.pop()
        while i < i_stop and j < j_stop and earlier[i] == later[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_stop and j < j_stop and earlier[i_stop - 1] == later[j_stop - 1]:
            i_stop, j_stop = i_stop - 1, j_stop - 1
            matched.append((i_stop, j_stop))
        if i == i_stop or j == j_stop:
            continue
        left, right = _unique_items(earlier, i, i_stop), _unique_items(later, j, j_stop)
        anchors = _longest_increasing_subsequence(
            [(left[item], right[item]) for item in left if item in right]
        )
        if anchors:
            matched += anchors
            boundaries = [(i - 1, j - 1), *anchors, (i_stop, j_stop)]
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matched)


def _unique_items(items: Sequence, start: int, stop: int) -> dict:
    counts = Counter(items[start:stop])
    return {items[i]: i for i in range(start, stop) if counts[items[i]] == 1}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second value, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _with_deduplicated_text(docs: DataFrame, rule: OverlapRule) -> DataFrame:
    removals = _find_lines_to_remove(select_texts(docs), rule)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        removals, rows["row.doc_id"] == removals["doc_id"], "left"
    ).select(
        "row",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    retained_lines = F.array_except(
        F.sequence(F.lit(1), F.size("lines")), "removed_lines"
    )
    return joined.select(
        "row",
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.array_join(
            F.transform(retained_lines, lambda n: F.element_at("lines", n)), "\n"
        ).alias("text"),
    )


def _find_lines_to_remove(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return `removed_lines` for each document that has lines to remove."""
    sections = settle(_split_sections(texts, rule.section_length))
    pairs = settle(_find_overlapping_pairs(sections, rule)).withColumn(
        "salt", salt("doc_id")
    )
    source_keys = ["source_id", "source_section"]
    sources = sections.select("doc_id", "section", "hashes").toDF(
        *source_keys, "earlier"
    )
    sources = pairs.select(*source_keys, "salt").distinct().join(sources, source_keys)
    section_pairs = pairs.join(sources, [*source_keys, "salt"]).join(
        sections, ["doc_id", "section"]
    )
    section_pairs = section_pairs.select(
        "doc_id", "doc_chars", "earlier", "hashes", "sizes", "numbers"
    )
    blocks = map_batches(
        section_pairs, _align, "doc_id long, first int, last int", rule=rule
    )
    lines = blocks.select(
        "doc_id", F.explode(F.sequence("first", "last")).alias("line")
    )
    return lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )


def _split_sections(texts: DataFrame, length: int) -> DataFrame:
    """Return hashes, sizes and numbers of non-blank lines in each section and its neighbours."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    line_numbers = F.transform("lines", lambda line, i: F.when(line != "", i + 1))
    non_blank_lines = F.array_remove("lines", "")
    lines = texts.select("doc_id", trimmed.alias("lines")).select(
        "doc_id",
        F.transform(non_blank_lines, lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(non_blank_lines, lambda line: F.length(line)).alias("sizes"),
        F.array_compact(line_numbers).alias("numbers"),
    )
    doc_chars = F.aggregate("sizes", F.lit(0), lambda total, size: total + size)
    lines = lines.withColumn("doc_chars", doc_chars).dropDuplicates(["doc_id"])
    last_section = (F.greatest(F.size("sizes") - 1, F.lit(0)) / length).cast("int")
    slice_start = F.greatest(F.col("section") - 1, F.lit(0)) * length + 1
    return lines.withColumn(
        "section", F.explode(F.sequence(F.lit(0), last_section))
    ).withColumns(
        {
            name: F.slice(name, slice_start, 3 * length)
            for name in ("hashes", "sizes", "numbers")
        }
    )


def _find_overlapping_pairs(sections: DataFrame, rule: OverlapRule) -> DataFrame:
    # Safe to collect: short documents have at most `block_chars` squared distinct shapes
    # (line count, character count), regardless of corpus size.
    short_docs = sections.where(F.col("doc_chars") < rule.block_chars)
    shapes = short_docs.select(
        F.size("sizes") * rule.block_chars + F.col("doc_chars")
    ).distinct()
    options = {"rule": rule, "short_shapes": [row[0] for row in shapes.collect()]}
    runs = map_batches(
        sections.drop("numbers"), _hash_run_batches, _RUN_SCHEMA, **options
    )
    runs = runs.withColumn("salt", salt("doc_id"))
    doc_hashes = runs.groupBy("hash", "doc_id", "salt").agg(
        F.min("section").alias("section")
    )
    shared_hashes = (
        doc_hashes.groupBy("hash")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("section", "doc_id").alias("source_section"),
            F.count("*").alias("holders"),
            F.collect_set("salt").alias("salts"),
        )
        .where(F.col("holders") > 1)
        .withColumn("salt", F.explode("salts"))
    )
    # Materialize the aggregation to free its shuffle data before the join shuffles the runs again.
    return (
        runs.join(settle(shared_hashes.drop("salts")), ["hash", "salt"])
        .where(F.col("doc_id") > F.col("source_id"))
        .where((F.col("holders") <= rule.rare_documents) | F.col("is_block"))
        .select("doc_id", "section", "source_id", "source_section")
        .distinct()
    )


def _hash_run_batches(
    batches: Batches, rule: OverlapRule, short_shapes: Sequence[int]
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _SECTION_BATCH_SIZE):
            yield from _hash_runs(
                batch.slice(start, _SECTION_BATCH_SIZE), rule, short_shapes
            )


def _hash_runs(
    sections: pa.RecordBatch, rule: OverlapRule, short_shapes: Sequence[int]
) -> Batches:
    """Hash each section's own lines, plus enough runs starting at them to cover every block.

    The hashed runs are the shortest runs of at least `block_chars` starting or ending at each
    line; any two adjacent long lines, to cover the blank lines between them; and runs with the
    same line and character counts as a short document.
    """
    hashes, sizes = (
        sections[name].flatten().to_numpy() for name in ("hashes", "sizes")
    )
    counts = sections["sizes"].value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sections)), counts)
    row_ends = np.repeat(np.cumsum(counts), counts)
    positions = concat_ranges(
        np.where(sections["section"].to_numpy(), -rule.section_length, 0), counts
    )
    first_lines = np.flatnonzero((positions >= 0) & (positions < rule.section_length))
    doc_chars = sections["doc_chars"].to_numpy()
    char_offsets = lengths_to_offsets(sizes)
    min_chars = rule.block_chars
    run_hashes, run_length = hashes[first_lines], 1
    while len(first_lines):
        last_lines = first_lines + run_length - 1
        chars = char_offsets[last_lines + 1] - char_offsets[first_lines]
        needs_first = chars - sizes[first_lines] < min_chars
        needs_last = chars - sizes[last_lines] < min_chars
        matches_short_shape = np.isin(run_length * min_chars + chars, short_shapes)
        should_emit = np.where(
            chars < min_chars,
            matches_short_shape,
            needs_first | needs_last | (run_length == 2),
        )
        should_emit |= run_length == 1
        is_block = chars >= doc_chars[rows[first_lines]].clip(max=min_chars)
        runs = sections.select(["doc_id", "section"]).take(
            rows[first_lines[should_emit]]
        )
        runs = runs.append_column("hash", pa.array(run_hashes[should_emit]))
        yield runs.append_column("is_block", pa.array(is_block[should_emit]))

        can_extend = needs_first & (last_lines + 1 < row_ends[first_lines])
        run_hashes = (
            mix64(run_hashes[can_extend]).view(np.int64)
            + hashes[last_lines[can_extend] + 1]
        )
        first_lines = first_lines[can_extend]
        run_length = run_length + 1


def _align(batches: Batches, rule: OverlapRule) -> Batches:
    schema = pa.schema({"doc_id": pa.int64(), "first": pa.int32(), "last": pa.int32()})
    for batch in batches:
        for start in range(0, len(batch), _PAIR_BATCH_SIZE):
            blocks = [
                {"doc_id": pair["doc_id"], "first": first, "last": last}
                for pair in batch.slice(start, _PAIR_BATCH_SIZE).to_pylist()
                for first, last in _find_common_blocks(
                    pair, min(rule.block_chars, pair["doc_chars"])
                )
            ]
            yield pa.RecordBatch.from_pylist(blocks, schema=schema)


def _find_common_blocks(pair: dict, min_chars: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last line number of each matching block of at least `min_chars`.

    Line numbers refer to the later document. The first diff aligns lines. Subsequent diffs align
    the distinct runs not yet covered by a block.
    """
    earlier, later = pair["earlier"], pair["hashes"]
    earlier_lines = set(earlier)
    sizes = {
        line: size for line, size in zip(later, pair["sizes"]) if line in earlier_lines
    }
    covered_until, earlier_starts = [0] * len(later), None
    pending_runs = list(_shortest_runs(later, sizes, min_chars))
    anchors = (
        [(i, j, j + 1) for i, j in patience_diff(earlier, later)]
        if pending_runs
        else []
    )
    while pending_runs:
        for i, start, stop in anchors:
            if covered_until[start] < stop:
                start, stop = _extend_match(earlier, later, i - start, start, stop)
                covered_until[start:stop] = (
                    max(stop, end) for end in covered_until[start:stop]
                )
                if sum(pair["sizes"][start:stop]) >= min_chars:
                    yield pair["numbers"][start], pair["numbers"][stop - 1]

        pending_runs, spans_by_run = [
            run for run in pending_runs if covered_until[run[0]] < run[1]
        ], {}
        for start, stop in pending_runs:
            spans_by_run.setdefault(tuple(later[start:stop]), []).append((start, stop))
        if spans_by_run and earlier_starts is None:
            runs = _shortest_runs(earlier, sizes, min_chars)
            earlier_starts = {tuple(earlier[start:stop]): start for start, stop in runs}
        earlier_runs, later_runs = [
            run for run in earlier_starts or () if run in spans_by_run
        ], list(spans_by_run)
        aligned = (later_runs[j] for _, j in patience_diff(earlier_runs, later_runs))
        if not (
            anchors := [
                (earlier_starts[run], *span)
                for run in aligned
                for span in spans_by_run[run]
            ]
        ):
            return


def _shortest_runs(
    lines: list, sizes: dict, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for the runs of lines in `sizes` that `_hash_runs` emits as blocks."""
    for start, first in enumerate(lines):
        chars, stop = 0, start
        while (
            stop < len(lines)
            and lines[stop] in sizes
            and chars - sizes[first] < min_chars
        ):
            needs_last = chars < min_chars
            chars = chars + sizes[lines[stop]]
            stop = stop + 1
            needs_first = chars - sizes[first] < min_chars
            if chars >= min_chars and (needs_first or needs_last or stop == start + 2):
                yield start, stop


def _extend_match(
    earlier: list, later: list, offset: int, start: int, stop: int
) -> tuple[int, int]:
    """Extend a match in both directions, where `later[i]` aligns with `earlier[i + offset]`."""
    while (
        min(start, start + offset) > 0
        and later[start - 1] == earlier[start + offset - 1]
    ):
        start -= 1
    while (
        stop < min(len(later), len(earlier) - offset)
        and later[stop] == earlier[stop + offset]
    ):
        stop += 1
    return start, stop
