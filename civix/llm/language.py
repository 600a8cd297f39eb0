"""Language identification by known words first, and by ever shorter character n-grams for unseen words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.llm.shared import bounded_sample

#: Longest n-gram that an unseen word is tried with first.
LONGEST_GRAM = 5

#: Words whose evidence a task remembers.
REMEMBERED_WORDS = 400_000

_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Per word and n-gram, the log frequency in each language less the mean over languages."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def evidence(self, word: str) -> tuple[float, ...]:
        """A known word's own score, else the mean score of its longest n-grams that are known."""
        if word in self.words:
            return self.words[word]
        marked = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in self.grams]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known, strict=True))
        return (0.0,) * len(self.languages)


def _log_frequencies(counts: dict[str, np.ndarray], least: int) -> dict[str, tuple[float, ...]]:
    if not counts:
        return {}
    keys, table = list(counts), np.array(list(counts.values()), float)
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    logs -= logs.mean(axis=1, keepdims=True)
    return {keys[i]: tuple(logs[i].tolist()) for i in np.flatnonzero(table.sum(axis=1) >= least)}


def train_language_model(labelled: DataFrame, max_documents: int = 2_500) -> LanguageModel:
    """Learn from the columns text and lang of at most about ``max_documents`` different labelled texts.

    That bound keeps the model's word table small enough to send to every task. Rows without text or lang are skipped.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(labelled, ["text", "lang"], max_documents)
    counted = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
               .groupBy("lang", "word").count().toPandas())
    documents = sorted((r.lang, r["count"]) for r in sample.groupBy("lang").count().collect())
    languages = [lang for lang, _ in documents]
    at = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in counted.itertuples(index=False):
        words[word][at[lang]] += n
        marked = f"^{word}$"
        for gram, times in Counter(marked[i:i + k] for k in range(1, LONGEST_GRAM + 1) for i in range(len(marked) - k + 1)).items():
            grams[gram][at[lang]] += times * n
    share = np.array([n for _, n in documents], float)
    return LanguageModel(languages, np.log(share / max(share.sum(), 1)), _log_frequencies(words, 3), _log_frequencies(grams, 5))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the predicted language's probability) of every whole text.

    A null text and a text without letters give ``und`` and 0, as does a model that has learnt no language. Equal
    scores go to the language that is more frequent among the training documents. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        width = len(m.languages)
        table = np.zeros((REMEMBERED_WORDS + 1, width + 1))  # the last column counts words that have letters

        class Stems(dict):
            def __missing__(self, word):
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                self[word] = found = (*m.evidence(word), 1.0)
                return found

        class Rows(dict):
            def __missing__(self, token):
                found = [stems[word] for word in _LETTERS.findall(token.lower())]
                self[token] = at = len(self)
                table[at] = found[0] if len(found) == 1 else np.sum(found, axis=0) if found else 0
                return at

        stems, rows = Stems(), Rows()
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1):
                sums = np.zeros(width + 1)
                tokens = (text.as_py() or "").split()
                for at in range(0, len(tokens), 50_000):
                    if len(rows) > REMEMBERED_WORDS - 50_000:
                        rows.clear()
                    sums += table[np.fromiter(map(rows.__getitem__, tokens[at:at + 50_000]), np.int64)].sum(axis=0)
                if not width or not sums[width]:
                    best.append("und")
                    scores.append(0.0)
                    continue
                logits = sums[:width] + m.prior
                best.append(m.languages[int(logits.argmax())])
                scores.append(float(1 / np.exp(logits - logits.max()).sum()))
            yield pa.record_batch([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
