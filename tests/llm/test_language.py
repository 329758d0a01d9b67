import random
from functools import partial
from itertools import pairwise

import pytest
import zstandard
from pyspark.sql.functions import col

from tests.compare import rows, to_sorted_tuples
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from vitalshift.llm.language import LanguageModel, identify_languages, filter_identified

# Synthetic languages, each with its own 200-word vocabulary. The first two share most letters.
ALPHABETS = {"aa": "etaoinshrdlucm", "bb": "mculdrhsnioaté", "cc": "абвгдежзиклмно"}


def make_language_text(seed: int, n_words: int, lang: str) -> str:
    return " ".join(
        random.Random(seed).choices(
            random_text(0, 200, ALPHABETS[lang]).split(), k=n_words
        )
    )


def make_labelled_df(spark, per_language: int = 40):
    examples = [
        (make_language_text(seed, 80, lang), lang)
        for lang in ALPHABETS
        for seed in range(per_language)
    ]
    invalid = [(None, "dd"), ("12 + 34", "ee"), (random_text(0, 80, "xyz"), None)]
    return with_conflicting_columns(
        spark.createDataFrame(
            examples + examples[:5] + invalid, "text string, lang string"
        )
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(make_labelled_df(spark))


def test_model_is_size_bounded_and_independent_of_partitioning(spark, model):
    assert list(model.dictionaries) == list(ALPHABETS)
    assert LanguageModel.fit(make_labelled_df(spark).repartition(5)) == model
    small_model = LanguageModel.fit(make_labelled_df(spark), max_model_chars=3000)
    assert list(small_model.dictionaries) == list(ALPHABETS)
    assert (
        sum(len(content.decode()) for content in small_model.dictionaries.values())
        <= 3003
    )


@pytest.mark.parametrize("dictionary_chars, n_texts", [(100, 1), (1100, 2)])
def test_dictionaries_contain_only_complete_texts(spark, dictionary_chars, n_texts):
    for lang, content in LanguageModel.fit(
        make_labelled_df(spark), dictionary_chars=dictionary_chars
    ).dictionaries.items():
        included_texts = [
            text
            for seed in range(40)
            if (text := make_language_text(seed, 80, lang)) in content.decode()
        ]
        assert len(included_texts) == n_texts and len(" ".join(included_texts)) == len(
            content.decode()
        )


def test_predictions_match_reference_dictionary_compression(spark, model):
    def get_compressed_sizes(text: str) -> dict[str, int]:
        make_raw_dict = partial(
            zstandard.ZstdCompressionDict, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return {
            lang: len(
                zstandard.ZstdCompressor(5, make_raw_dict(content)).compress(
                    text.encode()
                )
            )
            for lang, content in model.dictionaries.items()
        }

    texts = [
        f"{make_language_text(n, n, lang_a)} {make_language_text(n, 90 - n, lang_b)}"
        for lang_a, lang_b in pairwise(ALPHABETS)
        for n in (5, 15, 80)
    ]
    result = to_sorted_tuples(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "margin",
    )
    for (_, lang, margin), reference_sizes in zip(
        result, map(get_compressed_sizes, texts), strict=True
    ):
        best, second_best, _ = sorted(reference_sizes.values())
        assert reference_sizes[lang] == best and margin == pytest.approx(
            1 - best / second_best, abs=0.03
        )


def test_predictions_use_full_text(spark, model):
    mixed_text = (
        f"{make_language_text(1, 2000, 'aa')} {make_language_text(2, 100_000, 'bb')}"
    )
    texts = [
        make_language_text(99, 60, "aa"),
        make_language_text(99, 60, "cc").upper(),
        mixed_text,
        None,
        "",
        "4 + 2 = 6 ½",
    ]
    result = identify_languages(
        with_conflicting_columns(
            documents(spark, [*texts, texts[0]], [*range(6), None])
        ),
        model,
    )
    expected = [("aa", True), ("aa", True), ("cc", True), ("bb", True)] + [
        ("und", False)
    ] * 3
    assert [
        row[1:] for row in to_sorted_tuples(result, "doc_id", "lang_pred", "accepted")
    ] == expected
    assert all(
        0.5 <= row["score"] < 1 if row["accepted"] else row["score"] == 0
        for row in rows(result)
    )
    assert "Exchange" not in get_physical_plan(result)


def test_tie_predicts_first_language_and_is_rejected(spark, model):
    tied_model = LanguageModel({"a1": model.dictionaries["aa"], **model.dictionaries})
    docs = with_conflicting_columns(
        documents(
            spark,
            [make_language_text(99, 60, lang) for lang in ("aa", "bb", "bb")],
            [0, 1, 1],
        )
    )
    assert to_sorted_tuples(
        identify_languages(docs, tied_model).filter(~col("accepted")),
        "lang_pred",
        "score",
    ) == [("a1", 0.0)]
    assert rows(filter_identified(docs, tied_model)) == rows(docs)[1:]


def test_single_language_is_scored_against_no_dictionary_baseline(model):
    monolingual_model = LanguageModel({"aa": model.dictionaries["aa"]})
    known_text = model.dictionaries["aa"][:300].decode()
    unknown_text = random_text(0, 60, "xyz")
    assert (
        monolingual_model.classify(known_text)[1] > 0.5
        and monolingual_model.classify(unknown_text)[1] < 0.05
    )


def test_empty_input(spark, model):
    assert rows(identify_languages(documents(spark, []), model)) == []
    empty_model = LanguageModel.fit(make_labelled_df(spark, per_language=0))
    assert to_sorted_tuples(
        identify_languages(documents(spark, ["abc"]), empty_model),
        "lang_pred",
        "accepted",
    ) == [("und", False)]
