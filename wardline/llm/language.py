"""Language of documents, from the languages of their words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import runs_of_text
from wardline.llm.language_crf import REMEMBERED_WORDS, Labeller, LanguageModel, fit, words
from wardline.llm.letters import LetterModel, fit_letters
from wardline.llm.samples import bounded_sample

UNKNOWN = "und"
# Documents per language that the model is fitted on.
TRAINING_DOCUMENTS = 400
# Bytes of text whose words are held and labelled together.
TEXT_AT_ONCE = 3 << 20
# Codes such as keys and hashes. Their letters are of no language.
_CODE = re.compile(r"\w*\d\w*")


def _training_rows(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages of about TRAINING_DOCUMENTS rows per language (doc_id, text, lang)."""
    usable = labelled.where("text is not null").select("doc_id", "text", "lang")
    sample = sorted((r.doc_id or 0, r.text, r.lang) for r in bounded_sample(usable, "lang", "doc_id", TRAINING_DOCUMENTS).collect())
    return [text for _, text, _ in sample], [lang for *_, lang in sample]


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit the word labeller on about TRAINING_DOCUMENTS rows per language (doc_id, text, lang)."""
    return fit(*_training_rows(labelled))


def train_letter_model(labelled: DataFrame) -> LetterModel:
    """Learn from the same rows which words belong to any of the languages."""
    texts, languages = _training_rows(labelled)
    return fit_letters([words(_CODE.sub(" ", t)) for t in texts], languages)


class _Judge:
    """Tells texts in no learned language. Every distinct word counts once, so repeated lines weigh no more than others."""

    def __init__(self, letters: LetterModel):
        self.letters = letters
        self.usual: dict[str, float] = {}

    def _foreign(self, found: set[str]) -> bool:
        if len(self.usual) > REMEMBERED_WORDS:
            self.usual.clear()
        for word in found.difference(self.usual):
            self.usual[word] = self.letters.usual(word)
        return not found or self.letters.foreign(sum(self.usual[w] for w in found), len(found))

    def foreign(self, text: str, found: list[str]) -> bool:
        # A single letter has no order of letters to judge. Codes are left out only where they could matter, as few texts need it.
        several = {w for w in found if len(w) > 1}
        return bool(several) and self._foreign(several) and self._foreign({w for w in words(_CODE.sub(" ", text)) if len(w) > 1})


def with_language(docs: DataFrame, model: LanguageModel, letters: LetterModel | None = None, name: str = "language") -> DataFrame:
    """`docs` with a struct column, called `language` unless given a `name`: lang_pred and score.

    The prediction reads text alone. lang_pred is the language expected for
    most words and score the share of words expected in it. A null text, or one
    without a letter, is `und` with score 0, and so is every text if the model
    has learned no language. Given `letters`, so is a text in no learned language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, letters))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, letters = shared.value
        labeller, names = Labeller(model), model.languages
        judge = _Judge(letters) if letters else None
        for batch in batches:
            found = pd.DataFrame({"lang_pred": [UNKNOWN] * len(batch), "score": 0.0})
            for start, length in runs_of_text(pa.array(batch, pa.string()), TEXT_AT_ONCE):
                texts = [words(t) if names else [] for t in batch[start : start + length]]
                if judge:
                    texts = [[] if own and judge.foreign(t, own) else own for t, own in zip(batch[start : start + length], texts)]
                known = [k for k, own in enumerate(texts) if own]
                if known:
                    shares = labeller.shares([texts[k] for k in known])
                    rows = [start + k for k in known]
                    found.loc[rows, "lang_pred"] = [names[k] for k in shares.argmax(axis=1)]
                    found.loc[rows, "score"] = shares.max(axis=1).clip(0, 1)
            yield found

    return docs.withColumn(name, F.pandas_udf(predict, "lang_pred string, score double")("text"))


def keep_identified(docs: DataFrame, model: LanguageModel, letters: LetterModel) -> DataFrame:
    """The documents that are in a learned language, or a mixture of them, all columns unchanged.

    A low score is no reason to reject: lines common to texts of all languages lower it in good documents.
    """
    own = "_identified_language"
    return with_language(docs, model, letters, own).where(F.col(f"{own}.lang_pred") != UNKNOWN).drop(own)
