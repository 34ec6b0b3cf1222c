"""Merkle fingerprints of texts.

The leaves are a text's paragraphs: its lines, long ones cut where words or
marks of a certain kind end, so that an edit moves no cut much beyond its own
place.  Runs of paragraphs form sections, which end where
a leaf's hash ends in 0, so an edit moves no section border beyond its own.
The root is equal exactly for equal texts; where roots differ, comparing
sections and then the leaves of differing sections locates the edit.

A fingerprint is ``root:`` and the sections' leaf hashes, leaves separated by
spaces and sections by ``/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A paragraph holds at least 60 characters and ends after a mark, a digit or one
# of a few letters before white space; without any, after 400 characters.
PARAGRAPH = r"[^\n]{60,400}?(?:[.,!?;:0-9dy]\s|[。、，！？]|\n)|[^\n]{1,400}\n?|\n"


def merkle_fingerprint(text: Column) -> Column:
    """The fingerprint of a text; NULL counts as empty."""
    paragraphs = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    leaves = F.array_join(F.transform(paragraphs, _hash), " ")
    sections = F.split(leaves, "(?<=0) ", -1)
    # A one-element transform binds the sections, so they are computed once.
    return F.transform(
        F.array(sections),
        lambda s: F.concat(F.sha2(F.array_join(F.transform(s, _hash), " "), 256), F.lit(":"), F.array_join(s, "/")),
    )[0]


def _hash(part: Column) -> Column:
    return F.lower(F.lpad(F.hex(F.xxhash64(part)), 16, "0"))


def root(fingerprint: Column) -> Column:
    return F.substring_index(fingerprint, ":", 1)


def sections(fingerprint: Column) -> Column:
    return F.split(F.substring_index(fingerprint, ":", -1), "/", -1)


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct paragraphs that two fingerprints have in common, 0 to 1."""
    a, b = [F.array_distinct(F.split(F.substring_index(x, ":", -1), "[ /]", -1)) for x in (left, right)]
    shared = 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return F.when(root(left) == root(right), 1.0).otherwise(shared)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """0-based numbers of the paragraphs of ``new`` that lie in changed sections and not in ``old``."""
    leaves = F.split(F.substring_index(new, ":", -1), "[ /]", -1)
    split_all = lambda parts: F.split(F.array_join(parts, " "), " ", -1)
    differing = split_all(F.array_except(sections(new), sections(old)))
    edited = F.array_except(differing, split_all(F.array_except(sections(old), sections(new))))
    numbered = F.transform(leaves, lambda leaf, i: F.struct(leaf.alias("leaf"), i.alias("i")))
    found = F.transform(F.filter(numbered, lambda x: F.array_contains(edited, x["leaf"])), lambda x: x["i"])
    return F.when(root(old) == root(new), F.array().cast("array<int>")).otherwise(found)
