import random
import re
from collections import Counter

from cartwheel.llm import phrases


def expected(rows, least, explained, best):
    """Count every phrase in every piece."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    out = []
    for p, a in found.items():
        if any(n * 100 >= explained * a and len(q) > len(p) and q[0] == p[0] and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q))) for q, n in found.items()):
            continue
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k in range(2, len(p)) for l, r in [(counts[p[:k]], counts[p[:1] + p[k:]])])
        out.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        seen[lang] += 1
        if seen[lang] <= best:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def made_rows(seed, n):
    """Texts of few words with set phrases, copies, double blanks and odd signs, made up for the test."""
    r = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefghé" for b in ("", "x", "Y", "'z", " ")]
    fixed = [r.choices(words, k=r.randint(2, 8)) for _ in range(12)]
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(r.randint(0, 60)):
            text += " ".join(r.choice(fixed) if r.random() < 0.5 else r.choices(words, k=2)) + r.choice([" ", "  ", "\t", ". ", ",", "\n", " \r\n"])
        rows += [(r.choice(["en", "de", None]), text)] * r.choice([1, 1, 5])
    return rows


def test_equals_counting_every_phrase(spark):
    for seed, least in (1, 5), (2, 30):
        rows = made_rows(seed, 60) + [("en", None), ("xx", ""), ("long", "word " * 50000)]
        df = spark.createDataFrame([(*r, 0, "") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
        got = phrases.common_phrases(df, least=least, best=300)
        want = expected(rows, least, phrases.EXPLAINED, 300)
        assert len(want) > 50
        assert sorted(map(tuple, got.collect())) == want


def test_products_beyond_64_bits(spark):
    assert spark.range(1).selectExpr(f"(cast(9000000000000000000 as decimal(28,0)) * {phrases.SCALE}) div (cast(9000000000000000000 as decimal(28,0)) + 9000000000000000000)").first()[0] == 1000000


def test_no_texts(spark):
    assert phrases.common_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
