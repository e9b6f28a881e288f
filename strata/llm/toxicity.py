"""Toxicity scores of texts from a weighted lexicon.

The lexicon holds word beginnings and whole words. Its entries and weights come from labelled texts: entries are added
one at a time, each the one that explains most of what the others leave unexplained, so that words which merely
occur beside insults get no weight. Matching is one pass of an Aho-Corasick automaton over the folded text: lower
case, look-alike letters of other scripts as Latin ones, and digits that stand for letters as those letters. A
text's weights are added up and divided by its length. Exception phrases, in which an entry is harmless, count nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import chunks, passed_on, with_carried

CHUNK_BYTES = 4_000_000
MAX_TRAINING_ROWS = 20_000
MAX_CANDIDATES = 4_000  # entries that get a chance of a weight
MAX_ENTRIES = 200
MIN_TEXTS = 4  # toxic texts that an entry must occur in
MIN_EXCEPTION_TEXTS = 3  # texts, none of them toxic, that make a phrase an exception
BEGINNINGS = range(3, 9)  # letters of a word beginning

# Letters of other scripts that look like Latin ones, in lower case, and what they stand for.
LOOKALIKES = str.maketrans("авеіјкмнорсѕтухԁԛԝαβεικνορτυχ", "abeijkmhopcstyxdqwabeikvoptux")
# Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")

_SUBSTITUTED = re.compile(r"[013457@$]+(?=[^\W\d_])")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str | None) -> str:
    """The text's words in folded form, each between single spaces."""
    text = _SUBSTITUTED.sub(lambda found: found[0].translate(SUBSTITUTES), (text or "").lower().translate(LOOKALIKES))
    return f" {_NOT_LETTERS.sub(' ', text).strip()} "


def _entries(text: str) -> set[str]:
    """All entries that the folded text could match: its words and their beginnings."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if n <= len(w)}


def _entry_finder(entries: Iterable[str]) -> Callable[[str], set[str]]:
    """Tells which of the entries a folded text has."""
    automaton = _automaton({e: e for e in entries})
    return lambda text: {e for _, e in _matches(automaton, text)}


def _phrase_finder(entries: Iterable[str]) -> Callable[[str], set[str]]:
    """Gives each word of a folded text that matches an entry, with the next word."""
    automaton = _automaton({e: len(e) for e in entries})

    def phrases(text: str) -> set[str]:
        starts = {end + 1 - length for end, length in _matches(automaton, text)}
        ends = ((at, text.find(" ", text.find(" ", at + 1) + 1)) for at in starts)
        return {text[at + 1 : end] for at, end in ends if end > 0}

    return phrases


def _automaton(values: dict[str, object]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, value in values.items():
        found.add_word(entry, value)
    found.make_automaton()
    return found


def _matches(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, object]]:
    return automaton.iter(text) if len(automaton) else iter(())


def _share(count: np.ndarray | int, words: np.ndarray | int) -> np.ndarray:
    """How much an entry counts that occurs so often in a text of so many words: 1 for once in every 50 words or so."""
    return np.minimum(50 * count / (words + 50), 2)


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, phrases in which they are harmless, and the score's starting value."""

    base: float
    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()


def _counted(texts: DataFrame, make_finder: Callable[[], Callable[[str], set[str]]], least: int = 1) -> dict[str, int]:
    """How many of the texts have each key, for keys of `least` texts; a task's finder gives a folded text's keys."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, found = make_finder(), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(keys_of(folded(text)))
        yield pa.RecordBatch.from_pydict({"key": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    summed = texts.select("text").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {r.key: r.n for r in summed.where(F.col("n") >= least).toLocalIterator()}


def _select(text: np.ndarray, entry: np.ndarray, value: np.ndarray, toxic: np.ndarray, entries: int) -> tuple[float, dict[int, float]]:
    """Add the entry that explains most of the remaining error, refit all weights, and so on until none explains much."""
    order = np.argsort(entry, kind="stable")
    first = np.searchsorted(entry[order], np.arange(entries + 1))
    columns = np.ones((len(toxic), 1))
    weights = np.array([np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))])
    chosen: list[int] = []
    sizes = np.diff(first)
    open_ = np.ones(entries, bool)  # entries of other texts than those chosen
    while len(chosen) < MAX_ENTRIES:
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = np.bincount(entry, value * (toxic - chance)[text], entries)
        bend = np.bincount(entry, value**2 * (chance * (1 - chance))[text], entries) + 1
        gain = np.where(open_ & (slope > 0), slope**2 / bend, 0)
        best = int(np.argmax(gain)) if entries else 0
        if not entries or gain[best] < 2:
            break
        chosen.append(best)
        rows = order[first[best] : first[best + 1]]
        shared = np.bincount(entry, np.isin(text, text[rows]), entries)
        open_ &= (shared < 0.9 * sizes) | (shared < 0.9 * sizes[best])
        column = np.zeros(len(toxic))
        column[text[rows]] = value[rows]
        columns, weights = np.column_stack([columns, column]), np.append(weights, 0.0)
        penalty = np.append(1e-6, np.full(len(chosen), 0.1))
        for _ in range(8):  # Newton steps, shortened where they would overshoot
            chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
            bends = (columns * (chance * (1 - chance))[:, None]).T @ columns + np.diag(penalty)
            step = np.linalg.solve(bends, columns.T @ (toxic - chance) - penalty * weights)
            weights = weights + step * min(1, 4 / max(np.abs(step).max(), 1e-9))
    return float(weights[0]), dict(zip(chosen, weights[1:].tolist(), strict=True))


def learn_lexicon(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, exceptions: Iterable[str] = ()) -> Lexicon:
    """The lexicon that tells labelled texts apart.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1; 1 counts if a document has both). Null ids and
    labels are left out. At most `max_rows` labelled documents are used, chosen by a hash of their ids. Besides the
    given exception phrases, those are used that begin with an entry, end with the next word, and occur in
    several texts of which none is toxic. Without labelled texts the lexicon is empty and every score next to 0.
    """
    spark = documents.sparkSession
    rated = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = sample.repartition(spark.sparkContext.defaultParallelism).checkpoint()  # read several times below
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")

    in_toxic = _counted(toxic, lambda: _entries, MIN_TEXTS)
    known = spark.sparkContext.broadcast(tuple(in_toxic))
    in_clean = _counted(clean, lambda: _entry_finder(known.value))
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = texts.get(1, 0), texts.get(0, 0)
    strength = {
        e: (n / n_toxic - in_clean.get(e, 0) / max(1, n_clean)) / np.sqrt((n + in_clean.get(e, 0)) / (n_toxic + n_clean))
        for e, n in in_toxic.items()
    }
    candidates = sorted(strength, key=lambda e: (-strength[e], len(e), e))[:MAX_CANDIDATES]

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton({e: i for i, e in enumerate(candidates)})
        for batch in batches:
            found, words = [], []
            for text in map(folded, batch.column("text").to_pylist()):
                found.append(list(Counter(i for _, i in _matches(automaton, text)).items()))
                words.append(len(text.split()))
            entry = pa.array([[i for i, _ in f] for f in found], pa.list_(pa.int32()))
            count = pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.int64()), entry, count], ["toxic", "words", "entry", "count"])

    rows = sample.mapInArrow(occurrences, "toxic int, words long, entry array<int>, count array<int>").toArrow()
    if not rows.num_rows:
        return Lexicon(-np.inf, {})
    lists = rows["entry"].combine_chunks()
    text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
    value = _share(rows["count"].combine_chunks().flatten().to_numpy(), rows["words"].to_numpy()[text])
    base, weights = _select(text, lists.flatten().to_numpy(), value, rows["toxic"].to_numpy().astype(float), len(candidates))
    lexicon = {candidates[i]: w for i, w in weights.items() if w > 0}

    harmless = set(_counted(clean, lambda: _phrase_finder(lexicon), MIN_EXCEPTION_TEXTS))
    if harmless:
        harmless -= set(_counted(toxic, lambda: _phrase_finder(lexicon)))
    return Lexicon(base, lexicon, tuple(sorted(harmless | set(exceptions))))


def score_toxicity(documents: DataFrame, lexicon: Lexicon, carry: str | None = None) -> DataFrame:
    """doc_id, score (0 to 1) and matches (entries found outside exception phrases), a row for each input row.

    `documents` has doc_id (long) and text; of the other columns, the one named by `carry` is returned too. Null and
    empty texts match nothing and get the score that the lexicon starts from.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = {e: (len(e), w) for e, w in lexicon.weights.items()}
        automaton = _automaton(entries | {folded(p): (len(folded(p)), None) for p in lexicon.exceptions})
        for batch in chunks(batches, "text", CHUNK_BYTES):
            scores, counts = [], []
            for text in map(folded, batch.column("text").to_pylist()):
                found = [(end + 1 - length, length, weight) for end, (length, weight) in _matches(automaton, text)]
                if harmless := {at + i for at, length, weight in found if weight is None for i in range(length - 1)}:
                    found = [f for f in found if f[0] not in harmless]
                per_weight = Counter(weight for _, _, weight in found)
                total = sum(w * _share(n, text.count(" ") - 1) for w, n in per_weight.items()) if found else 0
                scores.append(1 / (1 + np.exp(-np.clip(lexicon.base + total, -700, 700))))
                counts.append(len(found))
            columns, names = passed_on(batch)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64()), pa.array(counts, pa.int64())], [*names, "score", "matches"])

    rows, schema = with_carried(documents, carry)
    return rows.mapInArrow(score, schema + "score double, matches long")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of four fifths of all ids; held_out marks the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches"
    )
