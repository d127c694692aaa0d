"""Incremental token counts that avoid re-encoding whole documents after an edit.

Each document is split into leaves of a few dozen pre-tokens, at boundaries that no tokenizer merges
across. A segment tree holds the character and token sums of the leaves. The trees form a separate
table, about 3% of the size of the texts, meant to be stored alongside them.

An edit uses the character sums to find the affected leaves, with one character of context on each
side, because a split point is only valid while both adjacent characters are unchanged. Those leaves
are re-encoded and their ancestors' sums updated.

When only the counts are needed, edits are represented as *patches*: the few surrounding words,
before and after the edit. A patch is enough to update its tree, so full texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, sort_array, struct

from haulscope.llm.corpus import (
    select_document_texts,
    include_documents,
    exclude_documents,
)
from haulscope.llm.encoding import UNICODE_WHITESPACE, ID_BYTES, Encoder, encoder_for
from haulscope.llm.steps import (
    map_partition_rows,
    map_batches,
    checkpoint_to_storage,
    iter_rows,
)

LEAF_CHARS = 256
# A leaf may grow to this length before more leaves are added to the tree.
MAX_LEAF_CHARS = 4 * LEAF_CHARS
TREE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, char_sums array<int>, token_sums array<int>"
)
PATCH_SCHEMA = (
    "doc_id bigint, n_chars bigint, n_edits bigint, "
    "patches array<struct<start: bigint, old: string, new: string>>"
)

_SPLIT_POINT_PATTERN = re.compile(f"[^{UNICODE_WHITESPACE}](?=[{UNICODE_WHITESPACE}])")

Edit = tuple[int, int, str]
Leaf = tuple[int, int]
Patch = tuple[int, str, str]


def build_token_trees(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the tree (``char_sums``, ``token_sums``) per document.

    Null or empty texts have no tokens, and long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(documents)
    return map_batches(texts, partial(_build_trees_batch, tokenizer_path), TREE_SCHEMA)


def apply_edits(
    documents: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Return the updated tree, ``text``, ``n_edits`` and ``n_chars_encoded`` per edited document.

    Args:
        trees: The stored output of :func:`build_token_trees` for the same texts and tokenizer.
        edits: ``doc_id``, ``start``, ``end`` (exclusive) and ``replacement``. Positions are code
            point offsets into the original text, before any edit is applied.

    A null replacement deletes the span, and edits are deduplicated. Edits with an unknown document
    or a null position are ignored. Positions are clamped to the text bounds and to the end of any
    overlapping earlier edit; edits with the same span are applied in order of ``replacement``.
    """
    edit = struct("start", "end", coalesce("replacement", lit("")).alias("replacement"))
    edits_by_doc = checkpoint_to_storage(
        edits.dropna(subset=["doc_id", "start", "end"])
        .groupBy("doc_id")
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    # Checkpointed on their own, the ids are usually small enough to avoid shuffling unedited texts.
    edited_ids = checkpoint_to_storage(edits_by_doc.select("doc_id"))
    joined = (
        include_documents(select_document_texts(documents), edited_ids)
        .join(
            include_documents(
                trees.select("doc_id", "char_sums", "token_sums"), edited_ids
            ),
            "doc_id",
        )
        .join(edits_by_doc, "doc_id")
    )
    schema = f"{TREE_SCHEMA}, text string, n_edits bigint, n_chars_encoded bigint"
    return map_batches(joined, partial(_apply_edits_batch, tokenizer_path), schema)


def merge_edited_rows(target: DataFrame, stored_edits: DataFrame) -> DataFrame:
    """Update a table of texts or trees with the stored results of :func:`apply_edits`."""
    update_columns = {"text", "n_tokens", "char_sums", "token_sums"}.intersection(
        target.columns
    )
    matched = include_documents(target, stored_edits).drop(*update_columns)
    updated = matched.join(stored_edits.select("doc_id", *update_columns), "doc_id")
    return exclude_documents(target, stored_edits).unionByName(updated)


def find_pattern_edits(
    documents: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Return one edit per regex match, replacing the match with that pattern's literal string."""
    schema = "doc_id bigint, start bigint, end bigint, replacement string"
    return map_partition_rows(
        select_document_texts(documents),
        partial(_generate_edit_rows, replacements),
        schema,
    )


def find_pattern_patches(
    documents: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Return the edits of :func:`find_pattern_edits` as ``patches``, one row per edited document."""
    find_patches = partial(_find_patches_batch, replacements)
    return map_batches(
        select_document_texts(documents), find_patches, PATCH_SCHEMA
    ).filter("n_edits > 0")


def apply_patches(
    trees: DataFrame, patches: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Return the updated tree, ``n_edits`` and ``n_chars_encoded`` per patched document (no text).

    ``patches`` is the output of :func:`find_pattern_patches` for the texts that ``trees`` was built
    from. Patches for documents without a tree are ignored.
    """
    joined = trees.select("doc_id", "char_sums", "token_sums").join(
        patches.select("doc_id", "n_chars", "n_edits", "patches"), "doc_id"
    )
    schema = f"{TREE_SCHEMA}, n_edits bigint, n_chars_encoded bigint"
    return map_batches(joined, partial(_apply_patches_batch, tokenizer_path), schema)


@dataclass
class TokenTree:
    """Segment tree in heap order: node 1 is the root, and the leaves fill each list's second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()

        def build_sums(level: list[int]) -> list[int]:
            parents = [left + right for left, right in zip(level[::2], level[1::2])]
            return (build_sums(parents) if parents else [0]) + level

        padded = leaves + [(0, 0)] * (width - len(leaves))
        return cls(*(build_sums(list(values)) for values in zip(*padded)))

    @property
    def leaf_nodes(self) -> range:
        return range(len(self.chars) // 2, len(self.chars))

    def require_length(self, n_chars: int) -> None:
        if self.chars[1] != n_chars:
            raise ValueError("A token tree was built from another version of its text")

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf node containing ``position`` (clamped to the text) and its start offset."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def set_leaf(self, node: int, leaf: Leaf) -> None:
        char_delta = leaf[0] - self.chars[node]
        token_delta = leaf[1] - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def with_leaves(self, leaf_updates: Mapping[range, list[Leaf]]) -> TokenTree:
        """Replace each node range with new leaves, in place if they fit, otherwise in a new tree."""
        if all(len(leaves) <= len(nodes) for nodes, leaves in leaf_updates.items()):
            for nodes, leaves in leaf_updates.items():
                for node, leaf in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                    self.set_leaf(node, leaf)
            return self
        slots = {
            node: [(self.chars[node], self.tokens[node])] for node in self.leaf_nodes
        }
        for nodes, leaves in leaf_updates.items():
            slots.update(
                {node: leaves if node == nodes.start else [] for node in nodes}
            )
        return TokenTree.over(
            [leaf for slot in slots.values() for leaf in slot if leaf[0]]
        )


@dataclass
class _EditRegion:
    """A range of adjacent leaves, the text span they cover, and the edits within that span."""

    nodes: range
    start: int
    end: int
    edits: list[Edit]


def edit_text(
    encoder: Encoder, text: str, tree: TokenTree, edits: list[Edit]
) -> tuple[str, TokenTree, int]:
    """Apply sorted edits and return the new text, its tree and the number of characters encoded."""
    tree.require_length(len(text))
    edits = list(_clamp_edits(edits, len(text)))
    leaf_updates, n_encoded = {}, 0
    for region in _find_affected_regions(tree, edits):
        region_text = _splice_edits(text, region.start, region.end, region.edits)
        chars_per_node = -(-len(region_text) // len(region.nodes))
        leaf_chars = (
            chars_per_node
            if LEAF_CHARS < chars_per_node <= MAX_LEAF_CHARS
            else LEAF_CHARS
        )
        leaf_updates[region.nodes] = _measure_leaves(
            encoder, _split_into_leaves(region_text, leaf_chars)
        )
        n_encoded += len(region_text)
    return (
        _splice_edits(text, 0, len(text), edits),
        tree.with_leaves(leaf_updates),
        n_encoded,
    )


def edits_to_patches(text: str, edits: list[Edit]) -> list[Patch]:
    """Expand sorted edits to the nearest unaffected split points, merging overlapping regions."""
    regions: list[_EditRegion] = []
    for edit in _clamp_edits(edits, len(text)):
        if not regions or edit[0] - 1 >= regions[-1].end:
            start = max(edit[0] - 1, 0)
            while start and not _SPLIT_POINT_PATTERN.match(text, start - 1):
                start -= 1
            regions.append(_EditRegion(range(0), start, start, []))
        if edit[1] >= regions[-1].end:
            split_point = _SPLIT_POINT_PATTERN.search(text, edit[1])
            regions[-1].end = split_point.end() if split_point else len(text)
        regions[-1].edits.append(edit)
    return [
        (
            region.start,
            text[region.start : region.end],
            _splice_edits(text, region.start, region.end, region.edits),
        )
        for region in regions
    ]


def patch_tree(encoder: Encoder, tree: TokenTree, patches: list[Patch]) -> None:
    """Apply each patch's character and token deltas in place, merging the leaves it spans."""
    counts = _measure_leaves(
        encoder, [snippet for _, old, new in patches for snippet in (old, new)]
    )
    for (start, _, _), old, new in reversed(
        list(zip(patches, counts[::2], counts[1::2]))
    ):
        first = tree.locate(start)[0]
        last = tree.locate(start + old[0] - 1)[0]
        chars = sum(tree.chars[first : last + 1])
        tokens = sum(tree.tokens[first : last + 1])
        for node in range(first + 1, last + 1):
            tree.set_leaf(node, (0, 0))
        tree.set_leaf(first, (chars + new[0] - old[0], tokens + new[1] - old[1]))


def _split_into_leaves(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """Split the text into chunks of at least ``leaf_chars`` characters; the last may be shorter."""
    chunks, start = [], 0
    while start < len(text):
        split_point = _SPLIT_POINT_PATTERN.search(text, start + leaf_chars - 1)
        chunks.append(text[start : split_point.end() if split_point else None])
        start += len(chunks[-1])
    return chunks


def _measure_leaves(encoder: Encoder, chunks: list[str]) -> list[Leaf]:
    return [
        (len(chunk), len(ids) // ID_BYTES)
        for chunk, ids in zip(chunks, encoder.encode(chunks))
    ]


def _clamp_edits(edits: list[Edit], length: int) -> Iterator[Edit]:
    last_end = 0
    for start, end, replacement in edits:
        start = min(max(start, last_end), length)
        last_end = min(max(end, start), length)
        yield start, last_end, replacement


def _find_affected_regions(tree: TokenTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        if not regions or edit[0] - 1 >= regions[-1].end:
            first, start = tree.locate(edit[0] - 1)
            regions.append(_EditRegion(range(first, first), start, start, []))
        region = regions[-1]
        if edit[1] >= region.end:
            last, start = tree.locate(edit[1])
            region.nodes, region.end = (
                range(region.nodes.start, last + 1),
                start + tree.chars[last],
            )
        region.edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_trees_batch(path: str, batch: pa.RecordBatch) -> list:
    chunks_by_doc = [_split_into_leaves(text) for text in batch["text"].to_pylist()]
    leaves = iter(
        _measure_leaves(encoder_for(path), list(chain.from_iterable(chunks_by_doc)))
    )
    trees = [
        TokenTree.over(list(islice(leaves, len(chunks)))) for chunks in chunks_by_doc
    ]
    return [
        batch["doc_id"],
        *zip(*((tree.tokens[1], tree.chars, tree.tokens) for tree in trees)),
    ]


def _apply_edits_batch(path: str, batch: pa.RecordBatch) -> Iterator[tuple]:
    encoder, rows = encoder_for(path), []
    for doc_id, text, chars, tokens, edit_structs in iter_rows(batch):
        edits = [tuple(edit.values()) for edit in edit_structs]
        text, tree, n_encoded = edit_text(
            encoder, text, TokenTree(chars, tokens), edits
        )
        rows.append(
            (
                doc_id,
                tree.tokens[1],
                tree.chars,
                tree.tokens,
                text,
                len(edits),
                n_encoded,
            )
        )
    return zip(*rows)


def _apply_patches_batch(path: str, batch: pa.RecordBatch) -> Iterator[tuple]:
    encoder, rows = encoder_for(path), []
    for doc_id, chars, tokens, n_chars, n_edits, patch_structs in iter_rows(batch):
        tree, patches = TokenTree(chars, tokens), [
            tuple(patch.values()) for patch in patch_structs
        ]
        tree.require_length(n_chars)
        patch_tree(encoder, tree, patches)
        n_encoded = sum(len(old) + len(new) for _, old, new in patches)
        rows.append(
            (doc_id, tree.tokens[1], tree.chars, tree.tokens, n_edits, n_encoded)
        )
    return zip(*rows)


def _find_regex_edits(replacements: Mapping[str, str], text: str) -> list[Edit]:
    return sorted(
        {
            (*match.span(), replacement)
            for pattern, replacement in replacements.items()
            for match in re.finditer(pattern, text)
        }
    )


def _generate_edit_rows(
    replacements: Mapping[str, str], texts: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        (doc_id, *edit)
        for doc_id, text in texts
        for edit in _find_regex_edits(replacements, text)
    )


def _find_patches_batch(
    replacements: Mapping[str, str], batch: pa.RecordBatch
) -> Iterator:
    def build_patch_row(doc_id: int, text: str) -> tuple:
        edits = _find_regex_edits(replacements, text)
        return doc_id, len(text), len(edits), edits_to_patches(text, edits)

    return zip(*(build_patch_row(*row) for row in iter_rows(batch)))
