"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document stores a segment tree. Its leaves are runs of whole pre-tokens, and each node holds the character and
token counts of its subtree. An edit locates the affected leaves by character count, re-encodes only those leaves and
updates their ancestors. The root holds the document's total.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from epistrata.llm.arrays import segment_indices, sizes_to_offsets, text_batch_slices
from epistrata.llm.byte_pairs import (
    ENCODE_BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
)
from epistrata.llm.frames import prepare_workers, with_derived_columns

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_RESULT_TYPE = pa.struct(
    {
        "edited": pa.string(),
        "tree": _TREE_TYPE,
        "before": pa.int64(),
        "reencoded": pa.int64(),
    }
)

Leaves = tuple[list[int], list[int]]


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer_path: str | None = None,
    leaf_chars: int = 128,
) -> DataFrame:
    """Apply ``edits`` to the text of ``docs`` and compute exact token counts, without a shuffle.

    ``edits`` is an array of (start, end, replacement), using zero-based character offsets into the current text.
    ``tree`` is the ``token_tree`` that a previous call returned for that text. If it is null, omitted or does not
    match the text's length, the tree is built first.

    Adds or replaces text, n_tokens, token_tree, n_tokens_before (the count before the edits) and n_chars_reencoded
    (the characters re-encoded because of the edits).

    A null text has no tokens and stays null unless edited. Edits are applied by position, with ties in input order.
    Each is clamped to the text bounds and to the end of the previous edit. An edit with a null start is ignored, a
    null end means an insertion, and a null replacement means a deletion. Rows are processed independently, so IDs
    and duplicates have no effect. Texts may have any length, and empty input produces an empty result.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def recount(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        encoder = encoder_for(vocabulary.value)
        slices = text_batch_slices(texts, ENCODE_BATCH_BYTES)
        return pa.concat_arrays(
            [
                _recount_tokens(encoder, texts[s], trees[s], edit_lists[s], leaf_chars)
                for s in slices
            ]
        )

    tree = (F.lit(None) if tree is None else tree).cast(from_arrow_type(_TREE_TYPE))
    edits = (F.lit(None) if edits is None else edits).cast(EDITS_TYPE)
    return with_derived_columns(
        docs,
        recount("text", tree, edits),
        lambda result: {
            "text": F.coalesce(result["edited"], "text"),
            "n_tokens": result["tree"]["tokens"][1].cast("bigint"),
            "token_tree": result["tree"],
            "n_tokens_before": result["before"],
            "n_chars_reencoded": result["reencoded"],
        },
    )


@dataclass
class TokenTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, and the leaves fill the second half of each list.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Leaves) -> "TokenTree":
        return cls(*map(_build_sum_tree, leaves))

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing ``position``, or of the nearest leaf."""
        position = min(position, self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - len(self.chars) // 2, start, start + self.chars[node]

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace leaves ``first`` through ``last`` inclusive. Earlier leaves keep their indices."""
        capacity = len(self.chars) // 2
        padding = last + 1 - first - len(leaves[0])
        for sums, values in zip((self.chars, self.tokens), leaves):
            low, high = capacity + first, capacity + last
            if padding < 0:
                sums[:] = _build_sum_tree(
                    sums[capacity:low]
                    + values
                    + [value for value in sums[high + 1 :] if value]
                )
                continue
            sums[low : high + 1] = values + [0] * padding
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves affected by edits, and the character range it covers."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _recount_tokens(
    encoder: Encoder,
    texts: pa.Array,
    stored_trees: pa.Array,
    edits: pa.Array,
    leaf_chars: int,
) -> pa.Array:
    strings = [text or "" for text in texts.to_pylist()]
    trees = [TokenTree(**tree) if tree else None for tree in stored_trees.to_pylist()]
    rows_to_build = [
        row
        for row, tree in enumerate(trees)
        if tree is None or tree.chars[1] != len(strings[row])
    ]
    for row, leaves in zip(
        rows_to_build,
        _build_leaves(
            encoder, texts.take(np.array(rows_to_build, np.int64)), leaf_chars
        ),
    ):
        trees[row] = TokenTree.over(leaves)

    results, dirty_regions, patches = [], [], []
    for text, tree, row_edits in zip(strings, trees, edits.to_pylist()):
        regions = _find_edit_regions(tree, row_edits or [])
        row_patches = [
            _patch_text(text, region.start, region.end, region.edits)
            for region in regions
        ]
        replacements = [
            (region.start, region.end, patch)
            for region, patch in zip(regions, row_patches)
        ]
        edited = _patch_text(text, 0, len(text), replacements) if regions else None
        results.append(
            {
                "edited": edited,
                "tree": vars(tree),
                "before": tree.tokens[1],
                "reencoded": len("".join(row_patches)),
            }
        )
        dirty_regions += [(tree, region) for region in regions]
        patches += row_patches
    new_leaves = _build_leaves(
        encoder, pa.array(patches, pa.large_string()), leaf_chars
    )
    for (tree, region), leaves in zip(reversed(dirty_regions), reversed(new_leaves)):
        tree.replace(region.first, region.last, leaves)
    return pa.array(results, _RESULT_TYPE)


def _find_edit_regions(tree: TokenTree, edits: list[dict | None]) -> list[_EditRegion]:
    """Group edits into regions of leaves to re-encode.

    One unchanged character of context on each side of an edit is enough to keep the region's token boundaries valid.
    """
    regions = []
    cursor = 0
    text_length = tree.chars[1]
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"] or 0, start), text_length)
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.find(
            start - 1
        ), tree.find(cursor)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, region_start, region_end))
        regions[-1].last, regions[-1].end = last_leaf, region_end
        regions[-1].edits.append((start, cursor, edit["replacement"] or ""))
    return regions


def _patch_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_leaves(encoder: Encoder, texts: pa.Array, leaf_chars: int) -> list[Leaves]:
    """Split each text at atom boundaries into leaves of roughly equal length."""
    atoms = encoder.atoms(texts)
    char_offsets = sizes_to_offsets(atoms.chars())
    token_offsets = sizes_to_offsets(atoms.tokens())
    starts = char_offsets[atoms.offsets[:-1]]
    lengths = np.diff(char_offsets[atoms.offsets])
    leaf_counts = np.maximum(lengths // leaf_chars, 1)
    rows, leaf_indices = segment_indices(leaf_counts)
    bounds = np.searchsorted(
        char_offsets,
        np.append(
            starts[rows] + lengths[rows] * leaf_indices // leaf_counts[rows],
            char_offsets[-1],
        ),
    )
    leaf_sizes = np.diff(char_offsets[bounds]).tolist()
    leaf_tokens = np.diff(token_offsets[bounds]).tolist()
    leaf_offsets = sizes_to_offsets(leaf_counts).tolist()
    return [
        (leaf_sizes[start:end], leaf_tokens[start:end])
        for start, end in zip(leaf_offsets, leaf_offsets[1:])
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
