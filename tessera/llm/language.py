"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of its letters. A text gets the
language whose model needs the fewest bits per character. The lead over the other
languages is turned into a probability whose scale is fitted to labelled texts,
and a text that even its best model finds unusually hard is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import hashed_sample, map_columns
from tessera.llm.char_models import CharModels, add_rest, count_grams, fit_char_models, only_letters
from tessera.sources.tables import read_table

ORDER = 4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Models of all languages, the scale of the probabilities and the entropy above which a language is rejected."""

    models: CharModels
    scale: float = 1.0
    limits: np.ndarray | None = None

    def predict(self, texts: list[str | None], rest: list[list[float] | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, probability and whether it is rejected, for each text."""
        entropy, sizes = self.models.score(texts, rest)
        best = entropy.argmin(axis=1)
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        certainty = self.certainty(entropy, sizes, self.scale)
        hard = entropy[np.arange(len(best)), best] > (np.inf if self.limits is None else self.limits[best])
        return (
            [self.models.groups[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)],
            np.where(lettered, certainty, 0.0).tolist(),
            (hard | ~lettered).tolist(),
        )

    @staticmethod
    def certainty(entropy: np.ndarray, sizes: np.ndarray, scale: float) -> np.ndarray:
        """Probability of the best language; longer texts need a smaller lead."""
        lead = entropy - entropy.min(axis=1, keepdims=True)
        return 1 / np.exp(-scale * lead * np.sqrt(np.maximum(sizes, 1))[:, None]).sum(axis=1)


def fit_language_model(
    df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", calibration_rows: int = 5000
) -> LanguageModel | None:
    """Learn all languages of ``df`` from every row with a language; none if there is no such row.

    The scale and the rejection limits are fitted to ``calibration_rows`` of these
    rows, chosen by a hash of their key; only their scores come to the driver.
    """
    labelled = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    models = fit_char_models(count_grams(labelled, ORDER, only_letters, text, lang), ORDER, only_letters, lang)
    if models is None:
        return None
    shared = df.sparkSession.sparkContext.broadcast(models)

    def start():
        def work(texts, langs, rest):
            entropy, sizes = shared.value.score(texts, rest)
            return langs, entropy.tolist(), sizes

        return work

    sample = hashed_sample(labelled, key, calibration_rows).select(text, lang)
    sample = add_rest(sample, models, text)
    rows = map_columns(sample, "lang string, entropy array<double>, size long", start).limit(calibration_rows).collect()
    entropy, sizes = np.array([r.entropy for r in rows]), np.array([r.size for r in rows])
    truth = np.array([models.groups.index(r.lang) for r in rows])
    right = entropy.argmin(axis=1) == truth

    def loss(scale: float) -> float:
        p = np.clip(LanguageModel.certainty(entropy, sizes, scale), 1e-6, 1 - 1e-6)
        return -np.where(right, np.log(p), np.log(1 - p)).mean()

    limits = np.full(len(models.groups), np.inf)
    for g in range(len(models.groups)):
        own = entropy[truth == g, g]
        if len(own):
            limits[g] = np.median(own) + 2 * (np.quantile(own, 0.99) - np.median(own))
    return LanguageModel(models, min(np.geomspace(0.1, 100, 31), key=loss), limits)


def identify_languages(df: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every row of ``df``, from its whole text alone.

    A null text and one without letters is ``und`` with score 0, and so is every
    text if there is no model. Rows are never merged, and other columns play no part.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(keys, texts, rest):
            if shared.value is None:
                return keys, [UNDETERMINED] * len(keys), [0.0] * len(keys), [True] * len(keys)
            return keys, *shared.value.predict(texts, rest)

        return work

    kind = df.schema[key].dataType.simpleString()
    return map_columns(
        add_rest(df.select(key, text), model and model.models, text), f"`{key}` {kind}, lang_pred string, score double, rejected boolean", start
    )


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others show how well it does."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(documents, fit_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
