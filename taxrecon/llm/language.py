"""Language identification: known words first, character n-grams for the words left over.

A model holds, for every word seen often enough in the labelled sample, its log frequency in each
language, and the same for character n-grams of words. A text's score for a language is the sum
over its words. A word that the model lacks is scored by its longest n-grams that the model does
know, tried from length 5 down to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import sampled, slices, texts

UNKNOWN = "und"
LONGEST_GRAM = 5
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 100_000


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language, each relative to the item's mean over all languages.

    ``words`` and ``grams`` give an item's row in ``scores``, which has a column per language.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    _unseen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        row = self.words.get(word)
        return self._back_off(word) if row is None else self.scores[row]

    def _back_off(self, word: str) -> np.ndarray:
        found = self._unseen.get(word)
        if found is None:
            found = np.zeros(len(self.languages))
            for n in range(LONGEST_GRAM, 0, -1):
                rows = [self.grams[g] for g in _grams(word, n) if g in self.grams]
                if rows:
                    found = self.scores[rows].mean(axis=0)
                    break
            if len(self._unseen) >= _CACHED_WORDS:
                self._unseen.clear()
            self._unseen[word] = found
        return found

    def predict(self, batch: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability; ('und', 0) for a text without letters."""
        names, best = [UNKNOWN] * len(batch), np.zeros(len(batch))
        if not self.languages:
            return names, best
        split = [words_of(t) for t in batch]
        seen = pa.array([w for words in split for w in words], pa.string()).dictionary_encode()
        table = np.array([self.word_scores(w) for w in seen.dictionary.to_pylist()]).reshape(-1, len(self.languages))
        codes = seen.indices.to_numpy()
        owner = np.repeat(np.arange(len(batch)), [len(words) for words in split])
        totals = np.stack([np.bincount(owner, column[codes], len(batch)) for column in table.T], axis=1)
        share = np.exp(totals - totals.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        top = share.argmax(axis=1)
        for i, text in enumerate(batch):
            if any(map(str.isalpha, text)):
                names[i], best[i] = self.languages[top[i]], share[i, top[i]]
        return names, best


def _item_counts(text: str, language: str):
    """Per batch of labelled texts: how often each word (size 0) and n-gram (size n) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = Counter()
            for t, lang in zip(texts(batch, text), batch.column(language).to_pylist()):
                words.update((lang, w) for w in words_of(t))
            items = Counter({(lang, 0, w): n for (lang, w), n in words.items()})
            for (lang, word), n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        items[lang, size, gram] += n
            langs, sizes, names = zip(*items) if items else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(names, pa.string()),
                 pa.array(items.values(), pa.int64())],
                names=["lang", "size", "item", "n"],
            )

    return count


def train(
    labelled: DataFrame, id: str, text: str, language: str, per_language: int = 400, least_count: int = 3
) -> LanguageModel:
    """Learn a model from labelled texts.

    Every language gives about ``per_language`` texts (all, if it has fewer), chosen by a hash of
    their id, so the size of the model does not depend on the size of the table. Rows without a
    label or text are ignored; without any labelled row the model knows no language. Items seen
    fewer than ``least_count`` times are left to shorter n-grams.
    """
    rows = labelled.select(F.col(id), F.col(text), F.col(language)).dropna(subset=[text, language])
    sizes = dict(rows.groupBy(language).count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    counts = (
        rows.where(sampled(id, share[F.col(language)]))
        .select(text, language)
        .mapInArrow(_item_counts(text, language), "lang string, size int, item string, n long")
        .groupBy("size", "item", "lang").agg(F.sum("n").alias("n"))
        .groupBy("size", "item").agg(F.collect_list(F.struct("lang", "n")).alias("by_lang"), F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
        .toArrow()
    )
    n = np.zeros((counts.num_rows, len(languages)))
    place = {k: i for i, k in enumerate(languages)}
    for row, by_lang in zip(n, counts["by_lang"].to_pylist()):
        for x in by_lang:
            row[place[x["lang"]]] = x["n"]
    size, items = counts["size"].to_numpy(), counts["item"].to_pylist()
    for s in np.unique(size):
        own = size == s
        n[own] = np.log((n[own] + 0.5) / (n[own].sum(axis=0) + 0.5 * own.sum()))
    n -= n.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        {w: i for i, w in enumerate(items) if size[i] == 0},
        {g: i for i, g in enumerate(items) if size[i] > 0},
        n,
    )


def identify(df: DataFrame, model: LanguageModel, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score`` (0 to 1).

    A null text, or one without a letter, gives 'und' and 0, as does a model without languages. A
    text of unknown letters only gives the first language at equal shares. Ties go to the language
    that sorts first. Repeated rows are scored alike, and other columns of ``df`` play no part.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            names, best = shared.value.predict(texts(batch, "__text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(best)],
                names=[*batch.schema.names[1:], "lang_pred", "score"],
            )

    rows = df.select(F.col(text).alias("__text"), *keep)
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in rows.dtypes[1:]), "lang_pred string", "score double"])
    return rows.mapInArrow(score, schema)


def keep_identified(df: DataFrame, model: LanguageModel, text: str, least_score: float = 0.5) -> DataFrame:
    """The rows of ``df``, all columns as they are, whose language is known with ``least_score`` or more."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            names, best = shared.value.predict(texts(batch, text))
            yield batch.filter(pa.array([n != UNKNOWN and b >= least_score for n, b in zip(names, best)], pa.bool_()))

    return df.mapInArrow(keep, df.schema)
