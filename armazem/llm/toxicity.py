"""Toxicity of documents, after undoing disguised spelling.

Words that look disguised (digits or signs among letters, letters repeated three
times or more, single letters set apart) are read as the output of a noisy channel.
Each character may stand for several letters; Viterbi decoding over that lattice,
under a letter model of the corpus's own words, restores the likeliest word, or words
where letters are set apart: there each gap may also part two words. The restored text
is scored by a lexicon of words and word beginnings that labelled toxic documents have
and others lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.words import shingles
from armazem.session import new_run_dir

#: Labelled documents that the lexicon is learned from, at most.
SAMPLE = 20_000
SUPPORT, PRECISION = 6, 0.9
STEMS = (4, 5, 6)
#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
EDGES = ".,;:?!\"'()[]{}<>*_-&%#|"
TRIPLE = re.compile(r"(\w)\1\1")
#: Letters, or signs that stand for some, set apart one by one.
SPACED = re.compile(r"(?<![\w@$!|+(])[\w@$!|+(](?:(?:\s+|[._*-])[\w@$!|+(]){2,}(?!\w)")


class Decoder:
    """Restores disguised words under a letter trigram model."""

    def __init__(self, trigrams: dict[str, int]):
        self.trigrams, self.pairs = trigrams, Counter()
        for letters, n in trigrams.items():
            self.pairs[letters[:2]] += n
        self.decode = lru_cache(100_000)(self._decode)

    def _cost(self, before: str, letter: str) -> float:
        return -math.log((self.trigrams.get(before + letter, 0) + 0.1) / (self.pairs.get(before, 0) + 4.0))

    def _decode(self, token: str, spaced: bool = False) -> str:
        """The likeliest word; with ``spaced`` words, as any two letters may be parted."""
        # one lattice column for each run of a character: once or, for doubled letters, twice;
        # a path is a cost and its letters as a chain
        best: dict[str, tuple[float, tuple]] = {"^^": (0.0, ())}
        for run in re.finditer(r"(.)\1*", token):
            character, length = run[1], len(run[0])
            options = SIGNS.get(character, character if character.isalpha() else "")
            if not options:
                continue  # a separator inside the word
            times = (length,) if length < 3 and character.isalpha() else (1, 2) if length > 1 else (1,)
            if spaced and length > 2:
                times = (1, 2, 3, 4)[:length]  # two doubled letters may meet where words part
            column: dict[str, tuple[float, tuple]] = {}
            for letter in options:
                layer = best
                for n in range(1, max(times) + 1):
                    after: dict[str, tuple[float, tuple]] = {}
                    for before, (cost, path) in layer.items():
                        state, total = before[1] + letter, cost + self._cost(before, letter)
                        if total < after.get(state, (math.inf,))[0]:
                            after[state] = (total, (path, letter))
                        if spaced and (total := total + self._cost(state, "$")) < after.get("^^", (math.inf,))[0]:
                            after["^^"] = (total, (path, letter + " "))
                    layer = after
                    if n in times:
                        for state, found in after.items():
                            if found[0] < column.get(state, (math.inf,))[0]:
                                column[state] = found
            best = column
        path = min(((cost + (self._cost(state, "$") if state != "^^" else 0), path) for state, (cost, path) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def restored_words(text: str, decoder: Decoder | None) -> set[str]:
    """Distinct lower-case words of a text, disguised ones also as restored."""
    text = text.lower()
    found = {token.strip(EDGES) for token in set(text.split())}
    if decoder is None:
        return found
    disguised = {w for w in found if (not w.isalpha() or TRIPLE.search(w)) and any(map(str.isalpha, w))}
    runs = {re.sub(r"[\s._*-]", "", m[0]) for m in SPACED.finditer(text)}
    found |= {decoder.decode(w) for w in disguised if len(w) > 2}
    return found.union(*(decoder.decode(run, True).split() for run in runs if any(map(str.isalpha, run))))


def entries(words: set[str]) -> set[str]:
    """Lexicon entries that words may match: the words and their beginnings."""
    return words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n}


def _counted(trigrams: dict[str, int], wanted: set[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(trigrams)
        totals: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = entries(restored_words(text, decoder))
                totals[label].update(found if wanted is None else found & wanted)
        for label, counts in totals.items():
            yield pa.RecordBatch.from_pydict({"entry": pa.array(list(counts), pa.string()), "label": pa.array([label] * len(counts), pa.int32()),
                                              "docs": pa.array(list(counts.values()), pa.int64())})
    return count


def letter_trigrams(docs: DataFrame) -> DataFrame:
    """How often letters follow two others in the words of all documents, ends of words included.

    Words are counted first, so the letters of a word are taken apart once.
    """
    word = F.btrim("word", F.lit(EDGES))
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).select(word.alias("word")) \
        .where(F.col("word").rlike(r"^\p{L}+$") & ~F.col("word").rlike(r"(.)\1\1")).groupBy("word").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit("^^"), "word", F.lit("$"))
    letters = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(3)))
    return words.select(F.explode(letters).alias("letters"), "n").groupBy("letters").agg(F.sum("n").alias("n")).where("n > 2")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [int(found[0]) >> 1 if len(found := shingles(t.encode())) else 0 for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64())], names=["text", "label", "alike"])


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, int], dict[str, float]]:
    """Letter trigram counts, and lexicon entries with the share of toxic documents among their own.

    Near copies of a labelled text count once, so a repeated document can't pass its
    rare words off as toxic.
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    chosen = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    (docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")  # bounded by SAMPLE
     .mapInArrow(_keyed, "text string, label int, alike long").dropDuplicates(["alike"]).drop("alike").write.parquet(folder))
    known = docs.sparkSession.read.parquet(folder)
    trigrams = {r.letters: r.n for r in letter_trigrams(docs).collect()}  # bounded by the letters in use
    schema = "entry string, label int, docs long"
    toxic = {r.entry: r.docs for r in known.where("label = 1").mapInArrow(_counted(trigrams, None), schema)
             .groupBy("entry").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= SUPPORT).collect()}
    others = {r.entry: r.docs for r in known.where("label = 0").mapInArrow(_counted(trigrams, set(toxic)), schema)
              .groupBy("entry").agg(F.sum("docs").alias("docs")).collect()}
    shares = {entry: n / (n + others.get(entry, 0) + 0.5) for entry, n in toxic.items()}
    return trigrams, {entry: share for entry, share in shares.items() if share >= PRECISION}


def _scored(trigrams: dict[str, int], lexicon: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, heads = Decoder(trigrams), {entry[:4] for entry in lexicon}
        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                words = restored_words(text or "", decoder)
                found = entries({w for w in words if w[:4] in heads}) & lexicon.keys()
                scores.append(1 - math.prod(1 - lexicon[entry] for entry in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) to each row of ``docs``, kept whole in the struct ``row``.

    ``labels`` holds ``doc_id`` and ``label`` (1: toxic); the labelled texts are looked up in
    ``known`` (by default ``docs``). Null and empty texts, and texts without any entry of
    the lexicon, score 0. Without toxic labels every text scores 0.
    """
    trigrams, lexicon = learn_lexicon(docs if known is None else known, labels)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(_scored(trigrams, lexicon), rows.select("row", F.lit(0.0).alias("score")).schema)
