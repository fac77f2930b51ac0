"""The language of a text, by character language models.

Each language has an interpolated Kneser-Ney model of its letters. A text
belongs to the language whose model needs the fewest bits per letter. How sure
that is, and which texts fit no learned language, is calibrated on texts that
the models haven't seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
CHAR_BITS = 16
CHARS_AT_ONCE = 1 << 19
USUAL = 0.95  # share of a language's calibration texts that surely carry the right label


class Letters:
    """Code points as letters: lower case, 0 for all that is no letter."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, text: str) -> np.ndarray:
        """Letter codes of ``text``; other characters become single zeros, and
        one stands at either end."""
        if cls.table is None:
            letters = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
            for code in range(sys.maxunicode + 1):
                if (char := chr(code)).isalpha():
                    letters[code] = ord(char.lower()[0]) % (1 << CHAR_BITS) or 1
            cls.table = letters
        codes = cls.table[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def grams(codes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """For each letter or word end after the first code, it and the codes
    before it as one number; zeros stand before the text."""
    padded = np.concatenate([np.zeros(order - 2, dtype=np.uint64), codes.astype(np.uint64)])
    out = np.zeros(len(codes) - 1, dtype=np.uint64)
    for at in range(order):
        out = (out << np.uint64(CHAR_BITS)) | padded[at:at + len(out)]
    return out


def text_pieces(text: str) -> Iterator[np.ndarray]:
    """The grams of a text, in pieces of bounded size."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        yield grams(Letters.of(text[at:at + CHARS_AT_ONCE]))


def _hashes(keys: np.ndarray) -> np.ndarray:
    """Well-mixed keys; the mapping is one to one, so equal hashes are equal grams."""
    return keys * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModels:
    """Sorted gram hashes and, for each of them, the log probability in every
    language; by order, with the weights that pass on to the next lower one."""

    languages: list[str]
    keys: dict[int, np.ndarray] = field(default_factory=dict)
    log_p: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    log_rest: dict[int, np.ndarray] = field(default_factory=dict)
    floor: float = 0.0
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From the columns ``lang, gram, n``."""
        languages = sorted(counts["lang"].unique())
        model = cls(languages)
        if not languages:
            return model
        top = [counts[counts["lang"] == lang] for lang in languages]
        level = [(g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy(dtype=float)) for g in top]
        levels = {ORDER: level}
        for order in range(ORDER - 1, 0, -1):  # below the top: in how many contexts a gram goes on
            mask = np.uint64((1 << (CHAR_BITS * order)) - 1)
            level = [np.unique(keys & mask, return_counts=True) for keys, _ in level]
            levels[order] = level
        letters = len(np.unique(np.concatenate([keys for keys, _ in levels[1]])))
        model.floor = -float(np.log(letters + 1))
        lower_keys, lower = None, np.full((1, len(languages)), np.exp(model.floor))
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([k for k, _ in levels[order]]))
            contexts = np.unique(keys >> np.uint64(CHAR_BITS))
            mask = np.uint64((1 << (CHAR_BITS * (order - 1))) - 1)
            below = lower[np.searchsorted(lower_keys, keys & mask)] if order > 1 else np.repeat(lower, len(keys), 0)
            rest = np.ones((len(contexts), len(languages)))
            p = np.zeros((len(keys), len(languages)))
            place = np.searchsorted(contexts, keys >> np.uint64(CHAR_BITS))
            for lang, (own, n) in enumerate(levels[order]):
                once, twice = np.sum(n == 1), np.sum(n == 2)
                discount = once / (once + 2 * twice) if once else 0.5
                at = np.searchsorted(contexts, own >> np.uint64(CHAR_BITS))
                total = np.bincount(at, n, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                seen = total > 0
                rest[seen, lang] = discount * kinds[seen] / total[seen]
                p[np.searchsorted(keys, own), lang] = np.maximum(n - discount, 0) / total[at]
            p += rest[place] * below
            lower_keys, lower = keys, p
            for names, table, values in ((keys, "keys", p), (contexts, "contexts", rest)):
                sort = np.argsort(_hashes(names))
                getattr(model, table)[order] = _hashes(names)[sort]
                {"keys": model.log_p, "contexts": model.log_rest}[table][order] = np.log(
                    np.maximum(values[sort], 1e-12)).astype(np.float32)
        return model

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each gram's last letter after the others: one column per language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.floor, dtype=np.float32)
        hashes = _hashes(keys)
        at = np.minimum(np.searchsorted(self.keys[order], hashes), len(self.keys[order]) - 1)
        out = self.log_p[order][at]
        new = np.flatnonzero(self.keys[order][at] != hashes)
        if len(new):
            unseen = keys[new]
            mask = np.uint64((1 << (CHAR_BITS * (order - 1))) - 1)
            value = self.log_probabilities(unseen & mask, order - 1)
            hashes = _hashes(unseen >> np.uint64(CHAR_BITS))
            at = np.minimum(np.searchsorted(self.contexts[order], hashes), len(self.contexts[order]) - 1)
            out[new] = value + np.where((self.contexts[order][at] == hashes)[:, None], self.log_rest[order][at], 0)
        return out

    def cross_entropies(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of letters, and nats per letter or word end in each language."""
        total, size, letters = np.zeros(len(self.languages)), 0, 0
        for keys in text_pieces(text or ""):
            if len(keys):
                total -= self.log_probabilities(keys).sum(axis=0, dtype=float)
                size += len(keys)
                letters += int(np.count_nonzero(keys & np.uint64((1 << CHAR_BITS) - 1)))
        return letters, total / max(size, 1)

    def confidence(self, letters: np.ndarray, entropies: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        z = -entropies * self.sharpness * np.sqrt(np.maximum(letters, 1))[:, None]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def calibrate(self, letters: np.ndarray, entropies: np.ndarray, truth: np.ndarray) -> None:
        """Fit the sharpness of the confidence, and for each language the limit
        of nats per letter above which a text is none of it: halfway between a
        high quantile of its calibration texts and guessed letters. The texts
        above the quantile, some of which may be mislabelled, don't move it."""
        rows = np.arange(len(truth))
        choices = 2.0 ** np.arange(-6, 7)
        losses = []
        for self.sharpness in choices:
            losses.append(-np.log(np.maximum(self.confidence(letters, entropies)[rows, truth], 1e-9)).sum())
        self.sharpness = float(choices[int(np.argmin(losses))]) if len(truth) else 1.0
        own = entropies[rows, truth]

        def usual(nats: np.ndarray, default: float) -> float:
            return float(np.quantile(nats, USUAL, method="lower")) if len(nats) else default

        overall = usual(own, -self.floor)  # for languages without calibration texts
        high = np.array([usual(own[truth == lang], overall) for lang in range(len(self.languages))])
        self.limits = (high + np.maximum(high, -self.floor)) / 2

    def rejects(self, letters: int, best: int, entropy: float) -> bool:
        """Whether a text fits its best language worse than the language's limit
        allows; short texts have more room."""
        return not letters or entropy > self.limits[best] + 3 / np.sqrt(letters)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            found.setdefault(lang, []).extend(np.unique(p, return_counts=True) for p in text_pieces(text))
        for lang, parts in found.items():
            if parts:
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                       pa.array(n)], names=["lang", "gram", "n"])


def fit_language_models(labelled: DataFrame, texts_per_language: int = 4000, seed: int = 42) -> LanguageModels:
    """Learn from ``labelled`` (``doc_id, text, lang``), rows with nulls aside.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of their id; four fifths fit the models, the rest calibrates them. What
    the driver gathers, gram counts and calibration figures, is bounded by that
    sample.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").count()
    share = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    sample = (rows.join(sizes, "lang")
              .where(share * F.col("count") < texts_per_language))
    held = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(5)) == 0
    counts = (sample.where(~held).select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    model = LanguageModels.fit(counts)
    if model.languages:
        known = {lang: i for i, lang in enumerate(model.languages)}
        scored = (sample.where(held & F.col("lang").isin(model.languages))
                  .select("lang", "text").mapInArrow(_entropies(model), "lang string, letters long, nats array<double>")
                  .where("letters > 0").toPandas())
        nats = np.array(scored["nats"].tolist(), dtype=float).reshape(-1, len(model.languages))
        model.calibrate(scored["letters"].to_numpy(), nats, scored["lang"].map(known).to_numpy(dtype=int))
    return model


def _entropies(model: LanguageModels):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.cross_entropies(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("lang"), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([e.tolist() for _, e in found], pa.list_(pa.float64()))],
                                  names=["lang", "letters", "nats"])

    return score


def predicted_language(text: Column, model: LanguageModels) -> Column:
    """A struct of ``lang_pred, score, rejected`` for a text column.

    The score is the calibrated probability of the predicted language. A text
    that is null or has no letter is ``und`` with score 0 and rejected, as is
    every text if nothing was learned; a text that fits none of the languages is
    rejected but keeps its nearest one.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            letters, nats = model.cross_entropies(text) if model.languages else (0, None)
            if not letters:
                rows.append((UNKNOWN, 0.0, True))
                continue
            best = int(np.argmin(nats))
            score = float(model.confidence(np.array([letters]), nats[None])[0, best])
            rows.append((model.languages[best], score, bool(model.rejects(letters, best, nats[best]))))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that models are tested on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
