"""Merkle-tree fingerprints of texts over pieces, paragraphs and sections.

A paragraph is a line, hashed from pieces that end at punctuation marks, so that
pieces line up again behind an edit; longer stretches without a mark are cut every
``PIECE_CHARS`` code points.  A section is a run of paragraphs that ends where a
paragraph's hash says so, so an edit moves no section boundary but its own.  The
root is hashed from the sections.  All hashes are SHA-256: equal roots mean equal
texts, and where roots differ, differing sections and paragraphs locate the edit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_CHARS = 48
PIECE = rf"[^\n.,;:!?]{{1,{PIECE_CHARS}}}[.,;:!?]*\n?|[.,;:!?]+\n?|\n"
# Characters of a piece's hash that the fingerprint keeps.
SHORT = 8


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _pieces(text: Column) -> Column:
    """Hash of every piece; a mark behind it says whether the paragraph ends there."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.transform(pieces, lambda p: F.concat(_hash(p), F.when(p.endswith("\n"), ";").otherwise(",")))


def _paragraphs(pieces: Column) -> Column:
    return F.transform(F.split(F.array_join(pieces, ""), ";"), _hash)


def _sections(paragraphs: Column) -> Column:
    """Hashes of the sections: one paragraph in eight, by its hash, ends a section."""
    marked = F.transform(
        paragraphs, lambda p: F.concat(p, F.when(F.substring(p, 1, 1).isin("0", "1"), ";").otherwise(","))
    )
    return F.transform(F.split(F.array_join(marked, ""), ";"), _hash)


def paragraph_hashes(text: Column) -> Column:
    """Hash of every paragraph, in order."""
    return _paragraphs(_pieces(text))


def section_hashes(text: Column) -> Column:
    """Hash of every section, in order."""
    return _sections(paragraph_hashes(text))


def fingerprint(text: Column) -> Column:
    """The root's hash, a colon and the shortened hashes of the pieces, joined by dots.

    A null text counts as empty.  Equal texts have equal fingerprints, and texts
    with equal fingerprints are equal.
    """
    leaf = F.transform(_pieces(text), lambda p: F.substring(p, 1, SHORT))
    return F.concat(_hash(F.array_join(section_hashes(text), ",")), F.lit(":"), F.array_join(F.array_distinct(leaf), "."))


def likeness(one: Column, other: Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 if the roots are equal."""
    a, b = (F.split(F.substring_index(x, ":", -1), r"\.") for x in (one, other))
    common = 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return F.when(one == other, F.lit(1.0)).otherwise(common)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``new`` that ``old`` does not have."""
    added = F.array_except(paragraph_hashes(new), paragraph_hashes(old))
    at = F.transform(paragraph_hashes(new), lambda p, i: F.when(F.array_contains(added, p), i))
    return F.filter(at, lambda i: i.isNotNull())
