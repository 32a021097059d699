import math
import random
from collections import Counter

import pytest

from soundledger.llm.languages import BUCKETS, ROUNDS, languages_job, trigram_model, with_languages


def brute_force(samples, text):
    """The shares of the languages in one text, word by word and without arrays."""
    def trigrams(part):
        part = f" {part.lower()} ".encode()
        return [part[i:i + 3] for i in range(len(part) - 2)]

    counts = {lang: Counter(trigrams(sample)) for lang, sample in samples.items()}
    words = [{lang: math.prod((own[t] + 0.1) / (own.total() + 0.1 * BUCKETS) for t in trigrams(word)) for lang, own in counts.items()}
             for word in text.split()]

    def fitted(shares):
        for _ in range(ROUNDS):
            totals = [sum(word[lang] * share for lang, share in shares.items()) for word in words]
            shares = {lang: sum(word[lang] * share / total for word, total in zip(words, totals)) / len(words) for lang, share in shares.items()}
        return shares, sum(map(math.log, totals))

    first, _ = fitted(dict.fromkeys(samples, 1 / len(samples)))
    order = sorted(first, key=first.get, reverse=True)
    trials = []
    for k in range(1, len(order) + 1):
        start = {lang: max(first[lang], 1e-3) for lang in order[:k]}
        shares, fit = fitted({lang: share / sum(start.values()) for lang, share in start.items()})
        trials.append((fit - (k - 1) * (2 + math.log(len(words))), shares))
    return max(trials, key=lambda trial: trial[0])[1]


def test_mixtures_match_brute_force(spark):
    rng = random.Random(5)
    letters = {"one": "abcdefgh", "two": "efghijklm", "three": "aeimopqé"}
    words = {lang: ["".join(rng.choices(own, k=rng.randint(2, 7))) for _ in range(80)] for lang, own in letters.items()}
    samples = {lang: " ".join(rng.choices(own, k=400)) for lang, own in words.items()}
    texts = [" ".join(rng.choice(words[rng.choice(used)]) for _ in range(rng.randint(1, 60)))
             for used in (rng.sample(list(words), rng.randint(1, 3)) for _ in range(150))]
    model = trigram_model(spark.createDataFrame([(t, lang) for lang, t in samples.items()], "text string, lang string"))
    found = with_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert len(found) == len(texts) and {len(r.languages) for r in found} == {1, 2, 3}
    for row in found:
        assert dict(zip(row.languages, row.shares)) == pytest.approx(brute_force(samples, texts[row.id]), abs=0.01)


def test_held_out_documents(spark, data_root):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang").collect()}
    rows = languages_job(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == len(langs) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) > 0.97 * len(held)


def test_mixed_and_odd_texts(spark):
    texts = {"en": "the thing with the other that was there and then", "de": "der schöne ich nicht und die welche zwischen"}
    model = trigram_model(spark.createDataFrame([(t, lang) for lang, t in texts.items()] + [(None, "en"), ("x", None)], "text string, lang string"))
    assert model[0] == ["de", "en"]
    rows = [(1, texts["en"] * 3), (2, texts["de"].upper()), (3, f"{texts['en']} {texts['en']} {texts['de']}"), (4, None), (5, ""), (6, "12 !?"), (7, "the " * 50_000), (7, "a"), (None, "the")]
    out = with_languages(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id"), model).collect()
    found = {r.id: r.languages for r in out}
    assert len(out) == len(rows)
    assert (found[1], found[2], found[3]) == (["en"], ["de"], ["en", "de"])
    assert found[4] == found[5] == found[6] == []
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert with_languages(empty, trigram_model(empty)).collect() == []
    assert with_languages(spark.createDataFrame(rows[:1], "doc_id long, text string"), trigram_model(empty)).first().languages == []


def test_a_text_may_mix_all_languages(spark):
    texts = {"en": "the thing with other that was there and then", "de": "schöne ich nicht welche zwischen durch aber",
             "fr": "nous avons beaucoup toujours quelque chose heureux", "fi": "hyvää päivää kaikki yhdessä tänään kiitos"}
    model = trigram_model(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    mixed = with_languages(spark.createDataFrame([(1, " ".join(texts.values()))], "doc_id long, text string"), model).first()
    assert sorted(mixed.languages) == sorted(texts) and min(mixed.shares) > 0.15
