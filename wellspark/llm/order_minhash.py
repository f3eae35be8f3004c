"""Order MinHash: fingerprints that tell how alike two texts are in content and order.

The k-mers of a text are its runs of ``KMER_WORDS`` words, numbered by
occurrence, so a line that stands twice differs from one that stands once. For
each of ``SKETCHES`` rankings the two smallest k-mers are selected, put in the
order they have in the text, and hashed together. Moved passages change that
order, so the share of equal sketches follows the edit distance where plain
MinHash sees only the set.

The rankings are rotations of one order: sketch j selects the first two k-mers
from its own starting point on, going around at the end, so one order of a
text's k-mers serves all sketches. K-mers are hashed together with their
occurrence number before they are ranked, so each occurrence has a place of its
own in the order. Everything is a DataFrame expression over one row; no text is
split into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.session import cut_lineage

KMER_WORDS = 3
SKETCH_BITS = 6
SKETCHES = 1 << SKETCH_BITS
#: Positions take the low bits of a 64-bit number and hashes the rest, so one sort orders by both.
POSITION_BITS = 27
POSITION = (1 << POSITION_BITS) - 1


def _kmers(words: Column) -> Column:
    """Sorted numbers of hash and position, one for each k-mer, equal k-mers side by side; a shorter text is one k-mer."""
    last = F.greatest(F.size(words) - KMER_WORDS, F.lit(0))

    def number(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(words, i + k if k else i) for k in range(KMER_WORDS)])
        return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))

    return F.sort_array(F.transform(F.sequence(F.lit(0), last), number))


def _run_starts(kmers: Column) -> Column:
    """Where the occurrences of each k-mer begin in ``_kmers``, and the number of k-mers as the end."""
    kmer = lambda i: F.shiftright(F.get(kmers, i), POSITION_BITS)
    begins = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), lambda i: (i == 0) | (kmer(i) != kmer(i - 1)))
    return F.concat(begins, F.array(F.size(kmers)))


def _ranked(kmers: Column, starts: Column) -> Column:
    """``_kmers`` in the order of their hashes with the occurrence number; first occurrences keep their hash."""

    def occurrences(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get(starts, run + 1), start)
        return F.transform(F.slice(kmers, start + 1, end - start), numbered)

    def numbered(x: Column, n: Column) -> Column:
        hashed = F.xxhash64(F.shiftright(x, POSITION_BITS), n).bitwiseAND(F.lit(~POSITION))
        return F.when(n == 0, x).otherwise(hashed.bitwiseOR(x.bitwiseAND(F.lit(POSITION))))

    return F.sort_array(F.flatten(F.transform(starts, occurrences)))


def _selected(kmers: Column) -> Column:
    """An int for each sketch: its number and 16 bits of the hash of its two k-mers in text order."""
    size = F.size(kmers)
    sketch = lambda i: F.shiftright(F.get(kmers, i), 64 - SKETCH_BITS).cast("int")
    position = lambda x: x.bitwiseAND(F.lit(POSITION))
    kmer = lambda x: F.shiftright(x, POSITION_BITS)
    first, last = -SKETCHES // 2, SKETCHES // 2 - 1

    def pair(i: Column) -> Column:
        x, after = F.get(kmers, i), F.get(kmers, (i + 1) % size)
        ordered = position(x) <= position(after)
        mixed = F.xxhash64(F.when(ordered, kmer(x)).otherwise(kmer(after)), F.when(ordered, kmer(after)).otherwise(kmer(x)))
        return mixed.bitwiseAND(F.lit(0xFFFF)).cast("int")

    reached = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.coalesce(sketch(i) == sketch(i - 1), F.lit(False)))
    begun = lambda i: F.coalesce(sketch(i - 1) + 1, F.lit(first))
    runs = F.flatten(F.transform(reached, lambda i: F.array_repeat(pair(i), sketch(i) - begun(i) + 1)))
    chosen = F.concat(runs, F.array_repeat(pair(F.lit(0)), F.lit(last) - sketch(size - 1)))
    return F.transform(chosen, lambda h, j: F.shiftleft(j, 16) + h)


def text_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprints written by ``as_text``."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda j: F.substring(one, j * 4 + 1, F.lit(4)) == F.substring(other, j * 4 + 1, F.lit(4)))
    return F.size(equal) / SKETCHES


def add_sketches(frame: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``texts`` names the new column of each.

    A fingerprint is an array of ints, one for each sketch. Null counts as the
    empty text. Words, k-mers, their order and selection are projections of their
    own, so each is computed once however often the next refers to it.
    """
    others = [c for c in frame.columns if c not in texts]
    words = frame.select(*others, *[F.split(F.trim(F.coalesce(t, F.lit(""))), r"\s+").alias(t) for t in texts])
    kmers = words.select(*others, *[_kmers(F.col(t)).alias(t) for t in texts])
    runs = kmers.select(*others, *texts, *[_run_starts(F.col(t)).alias(f"{t} starts") for t in texts])
    ranked = runs.select(*others, *[_ranked(F.col(t), F.col(f"{t} starts")).alias(t) for t in texts])
    return ranked.select(*others, *[_selected(F.col(t)).alias(name) for t, name in texts.items()])


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, four for each sketch."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFF))), 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal sketches, from 0 to 1."""
    return F.size(F.array_intersect(one, other)) / SKETCHES


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text of ``versions`` and its edited text, and compare both with the next document.

    ``versions`` has doc_id (unique), text, edited_text and next_id, the doc_id of
    the document to compare with. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (hex digits), near_edited and near_next
    (likeness; null if next_id is no document). Null texts count as empty. Equal
    texts have equal fingerprints. Only fingerprints are shuffled to meet the next
    document's, after one pass over the texts that is kept in the shared folder.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited_text"))
    measured = versions.select("doc_id", "next_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text", "edited_text")
    marked = cut_lineage(
        add_sketches(measured, {"text": "sketches", "edited_text": "edited_sketches"}).select(
            "doc_id",
            "next_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("sketches")).alias("fingerprint"),
            as_text(F.col("edited_sketches")).alias("edited_fingerprint"),
            likeness(F.col("sketches"), F.col("edited_sketches")).alias("near_edited"),
        ),
        "fingerprints",
    )
    others = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return marked.join(others, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", text_likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")
    )
