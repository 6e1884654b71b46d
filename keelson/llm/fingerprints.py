"""Merkle trees over the sections, paragraphs and lines of text, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points in a leaf: a line is cut into pieces of this length, from its start.
LEAF_CHARS = 32


def merkle_tree(text: Column) -> Column:
    """Sections of a text with their paragraphs: an array of `hash, paragraphs: array of hash, leaves`.

    Blank lines part the sections, line ends part the paragraphs. A paragraph's leaves are
    hashes of its pieces of 32 code points; its own hash covers its characters, a section's
    hash those of its paragraphs. Null counts as an empty text, whose tree has one empty
    paragraph.
    """
    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(f"(?s)(.{{1,{LEAF_CHARS}}})"))
        return F.struct(F.sha2(line, 256).alias("hash"), F.transform(pieces, lambda x: F.xxhash64(x)).alias("leaves"))

    def section(paragraphs: Column) -> Column:
        return F.struct(_joined_hash(paragraphs).alias("hash"), paragraphs.alias("paragraphs"))

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    return F.transform(F.transform(sections, lambda x: F.transform(F.split(x, "\n"), paragraph)), section)


def _joined_hash(branches: Column) -> Column:
    return F.sha2(F.array_join(F.transform(branches, lambda x: x["hash"]), ""), 256)


def root(tree: Column) -> Column:
    """The fingerprint of a whole text: equal for equal texts only (64 hexadecimal digits)."""
    return _joined_hash(tree)


def leaves(tree: Column) -> Column:
    """The distinct leaves of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(
        tree, lambda x: F.transform(x["paragraphs"], lambda y: y["leaves"])))))


def likeness(first: Column, second: Column) -> Column:
    """Share of leaves that two sets of leaves have in common, from 0 to 1; 1 for two empty sets."""
    both = F.size(first) + F.size(second)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(first, second)) / both)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where two trees differ: `section, paragraph` (from 0) of each paragraph of `new` that `old` lacks.

    Sections whose hash `old` knows are skipped whole.
    """
    known_sections = F.transform(old, lambda x: x["hash"])
    known = F.flatten(F.transform(old, lambda x: F.transform(x["paragraphs"], lambda y: y["hash"])))

    def changes(section: Column, number: Column) -> Column:
        places = F.transform(section["paragraphs"], lambda x, i: F.struct(number.alias("section"), i.alias("paragraph"), x["hash"].alias("hash")))
        return F.when(F.array_contains(known_sections, section["hash"]), F.slice(places, 1, 0)).otherwise(
            F.filter(places, lambda x: ~F.array_contains(known, x["hash"])))

    return F.transform(F.flatten(F.transform(new, changes)), lambda x: F.struct(x["section"], x["paragraph"]))
