"""Document fingerprinting with Merkle trees, in pure Spark SQL. Equal root hashes imply equal
texts, and differing subtrees locate edits.

Each line is a paragraph. A section ends at a blank paragraph, or after about one in eight other
paragraphs, selected by hash, so an edit affects only its own boundary. A paragraph hash covers its
text, a section hash covers its paragraph hashes, and the root covers the section hashes. All use
SHA-256 with the tree level as an input prefix. Each leaf also stores short sentence hashes, used
to measure how much of an edited paragraph is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from queuemill.functions.binding import let
from queuemill.llm.arrays import prefix_scan, split_after
from queuemill.llm.corpus import temp_column_name, sanitize_text

# One in eight hex digests sorts below this threshold.
_SECTION_END = "2"


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree: a ``root`` hash and ``sections``, each with ``hash`` and ``paragraphs``.

    Each paragraph has ``hash``, ``length`` and ``sentences``. Null is treated as empty text.
    """

    def hash_node(level: str, content: Column) -> Column:
        return sha2(concat(lit(f"{level}:"), content), 256)

    def build_leaf(paragraph: Column) -> Column:
        sentences = array_remove(split(paragraph, r"[.!?](?: |\z)"), "")
        return struct(
            hash_node("paragraph", paragraph).alias("hash"),
            length(paragraph).alias("length"),
            transform(sentences, lambda sentence: xxhash64(sentence)).alias(
                "sentences"
            ),
        )

    def build_section(paragraphs: Column) -> Column:
        content = array_join(paragraphs["hash"], "")
        return struct(
            hash_node("section", content).alias("hash"), paragraphs.alias("paragraphs")
        )

    def build_root(sections: Column) -> Column:
        content = array_join(sections["hash"], "")
        return struct(
            hash_node("document", content).alias("root"), sections.alias("sections")
        )

    def is_section_end(paragraph: Column) -> Column:
        return (paragraph["length"] == 0) | (paragraph["hash"] < _SECTION_END)

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return let(
        transform(split_after(leaves, is_section_end), build_section), build_root
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the Merkle ``tree`` of each row's text, without a shuffle.

    Duplicate rows and rows with a null ``doc_id`` are processed like any other row.

    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", merkle_tree(sanitize_text()).alias("tree"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' sentence sets, or 1 for equal roots."""

    def get_sentence_hashes(tree: Column) -> Column:
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return array_distinct(flatten(paragraphs["sentences"]))

    def compute_dice(sets: Column) -> Column:
        num_shared = size(array_intersect(sets[0], sets[1]))
        return 2 * num_shared / greatest(size(sets[0]) + size(sets[1]), lit(1))

    similarity = let(
        array(get_sentence_hashes(left), get_sentence_hashes(right)), compute_dice
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's ``text`` with the text columns named in ``version_cols``.

    Adds ``fingerprint``, the root hash of ``text``. For each version column ``v``, also adds its
    root hash as ``v_fingerprint`` and its similarity to ``text`` as ``near_v``. Existing columns
    with these names are replaced.
    """
    tree_cols = {name: temp_column_name() for name in ("text", *version_cols)}
    base_tree = F.col(tree_cols["text"])
    output_cols = {"fingerprint": base_tree["root"]}
    for name in version_cols:
        output_cols[f"{name}_fingerprint"] = F.col(tree_cols[name])["root"]
        output_cols[f"near_{name}"] = jaccard_similarity(
            base_tree, F.col(tree_cols[name])
        )
    with_trees = docs.withColumns(
        {col: merkle_tree(sanitize_text(name)) for name, col in tree_cols.items()}
    )
    return with_trees.withColumns(output_cols).drop(*tree_cols.values())


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of :func:`fingerprint_documents`, descending only where hashes differ.

    Returns ``doc_id``, ``change``, and each changed paragraph's ``start`` and ``end`` offsets in
    code points. Offsets refer to the old text for ``removed`` paragraphs and to the new text for
    ``added`` ones. Moving or repeating a paragraph changes the root but is not reported. Documents
    whose ``doc_id`` is null or in only one table are skipped, and duplicate rows count once.
    """
    roots = [
        trees.select("doc_id", F.col("tree.root").alias(name)).distinct()
        for name, trees in (("old", before), ("new", after))
    ]
    edited = roots[0].join(roots[1], "doc_id").filter(F.col("old") != F.col("new"))
    old, new = (
        _explode_sections(trees.join(edited, "doc_id", "left_semi"))
        for trees in (before, after)
    )
    join_keys = ["doc_id", "hash"]
    old, new = (
        _explode_paragraphs(a.join(b, join_keys, "left_anti"))
        for a, b in ((old, new), (new, old))
    )
    removed = old.join(new, join_keys, "left_anti").withColumn("change", lit("removed"))
    added = new.join(old, join_keys, "left_anti").withColumn("change", lit("added"))
    return (
        removed.unionByName(added).select("doc_id", "change", "start", "end").distinct()
    )


def _paragraph_lengths(paragraphs: Column) -> Column:
    return transform(paragraphs, lambda paragraph: paragraph["length"] + 1)


def _explode_sections(trees: DataFrame) -> DataFrame:
    def get_length(section: Column) -> Column:
        return aggregate(
            _paragraph_lengths(section["paragraphs"]), lit(0), lambda acc, x: acc + x
        )

    sections = F.col("tree.sections")
    end_offsets = prefix_scan(transform(sections, get_length))
    zipped = arrays_zip(sections.alias("node"), end_offsets.alias("to"))
    start = F.col("to") - get_length(F.col("node"))
    return trees.select("doc_id", inline(zipped)).select(
        "doc_id", "node.*", start.alias("start")
    )


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    paragraphs = F.col("paragraphs")
    zipped = arrays_zip(
        paragraphs.alias("node"),
        prefix_scan(_paragraph_lengths(paragraphs)).alias("to"),
    )
    end = F.col("start") + F.col("to") - 1
    return sections.select("doc_id", "start", inline(zipped)).select(
        "doc_id",
        "node.hash",
        (end - F.col("node.length")).alias("start"),
        end.alias("end"),
    )
