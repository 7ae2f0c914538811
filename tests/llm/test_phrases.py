import re
from collections import Counter

from tablekit.llm import jobs, phrases


def brute_force(texts, min_count=10, redundant_from=50, top=2_000):
    """The same phrases from plain counters over all words."""
    counts, words = {}, Counter()
    for text, lang in texts:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in {phrase[:2], phrase[1:]}:
                    longest[part] = max(longest[part], a)
        rows = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and not (phrase in longest and 100 * longest[phrase] >= redundant_from * a):
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def found(table):
    return sorted(tuple(r) for r in table.collect())


def test_phrases_of_given_texts_match_plain_counters(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    result = jobs.language_phrases(spark, tiny)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for _, t in result.dtypes} == {"string", "bigint"}
    expected = brute_force(docs.select("text", "lang").collect())
    assert len(expected) > 100 and found(result) == expected


def test_flushes_cut_stripes_and_ties_at_the_end_change_nothing(spark, tiny, monkeypatch):
    monkeypatch.setattr(phrases, "_WORDS_AT_ONCE", 5_000)
    monkeypatch.setattr(phrases, "_COMMON", 0.00001)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").repartition(5)
    result = phrases.collocations(spark, docs, min_count=3, redundant_from=90, top=70)
    assert found(result) == brute_force(docs.select("text", "lang").collect(), 3, 90, 70)


def test_odd_texts(spark, documents, odd_documents):
    # Made-up lines: words with NUL and letters beyond ASCII, breaks without spaces, tabs, a language named und.
    lines = ["Ab\u0000 É\tc,Ab\u0000 É c", "x y.x y\nz x y;z", "über Über ÜBER", "one", "", None, ",.;", "a a a a"]
    rows = [(i, text, lang, None) for i, (text, lang) in enumerate((t, g) for t in lines * 3 for g in (None, "und", "de"))]
    docs = documents(rows).unionByName(odd_documents).repartition(3)
    expected = brute_force(docs.select("text", "lang").collect(), 3)
    assert len(expected) > 10
    assert found(phrases.collocations(spark, docs, min_count=3)) == expected
    assert phrases.collocations(spark, docs.limit(0)).count() == 0
    crowded = docs.withColumnsRenamed({"doc_id": "phrase", "source": "prefix", "n_chars": "count"})
    assert found(phrases.collocations(spark, crowded, min_count=3)) == expected
