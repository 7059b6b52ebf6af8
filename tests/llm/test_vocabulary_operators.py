"""Spelling variants, URL rules and source divergence against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from coordmill.llm import decontaminate, disclosure, source_audit, spelling, url_rules
from coordmill.llm.transducer import Transducer


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def prose():
    """Made-up texts with spelling mistakes, in two languages and three sources, one of them hot."""
    pick = random.Random(5)
    words = ["".join(pick.choice("aeiourstléñ") for _ in range(pick.randint(4, 8))) for _ in range(60)]
    rows = [(k, " ".join(_typo(pick, pick.choice(words)) for _ in range(80)) + ". Ω9x", pick.choice(["en", "fr"]),
             pick.choice(["a", "a", "b", "c"]), k) for k in range(60)]
    return [*rows, (60, None, None, "b", 1), (61, "", "en", None, 1), (0, *rows[0][1:]), (62, "x" * 50_000, "xx", "z", 0)]


def _typo(pick, word):
    at = pick.randrange(len(word))
    return pick.choice([word] * 8 + [word.upper(), word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "o" + word[at + 1:]])


DOC = "doc_id long, text string, lang string, source string, word int"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants(spark, prose):
    count = Counter(w for row in prose for w in re.findall("[a-z\u00c0-\u00ff]+", lower(row[1] or "")))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    want, forms = {}, {}
    for w, n in count.items():
        around = [x for x in count if near(w, x)]
        best = min(around, key=lambda x: (-count[x], x), default=None)
        if best and count[best] >= 2 * n:
            forms[w] = best
        want[w] = (n, len(around))
    got = spelling.spelling_variants(spark.createDataFrame(prose, DOC)).collect()
    assert {r.word: (r.n, r.n_near) for r in got} == want and len(got) == len(want) and forms
    for r in got:
        root = r.word
        while root in forms:
            root = forms[root]
        assert (r.form, r.root, r.form_n) == (forms.get(r.word), root, count.get(forms.get(r.word)))
    assert spelling.spelling_variants(spark.createDataFrame([], DOC)).count() == 0


def test_transducer_numbers_its_words():
    pick = random.Random(1)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.randint(1, 7))).encode() for _ in range(400)})
    built = Transducer.unpacked(Transducer.of(words).packed())
    assert built.places(words).tolist() == list(range(len(words)))
    others = [w + b"x" for w in words[:20]] + [b"", b"z", "é".encode()[:1]]
    assert set(built.places(others).tolist()) == {-1} and built.places([]).tolist() == []
    # Words with common beginnings and ends share states.
    shared = Transducer.of([b"redo", b"retie", b"undo", b"untie"])
    assert len(shared.ends) == 8


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence(spark, prose, small, monkeypatch):
    if small:  # several transducers, passes and blocks
        for name, size in (("TERMS_PER_TRANSDUCER", 20), ("BYTES_PER_PASS", 3000), ("TERMS_PER_BLOCK", 16), ("KEPT_COUNTS", 50)):
            monkeypatch.setattr(source_audit, name, size)
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in prose:
        lang, source = lang or "", source or ""
        found = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    want = set()
    for lang, source in groups:
        kept = sorted(t for t, n in docs[lang].items() if n >= 10)

        def share(of):
            total = sum(counts[lang, of][t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (counts[lang, of][t] + 2) // total for t in kept]

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        p, whole = share(source), share(None)
        pairs = sorted((-sum(map(differ, p, share(o))), o) for g, o in groups if g == lang and o != source)
        terms = sorted((-differ(a, b), t) for t, a, b in zip(kept, p, whole) if counts[lang, source][t] and a > b)[:10]
        want |= {(lang, source, part, item, -v, k) for part, ranked in (("pair", pairs), ("term", terms))
                 for k, (v, item) in enumerate(ranked, 1)}
    got = source_audit.source_divergence(spark.createDataFrame(prose, DOC)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_documents_give_no_divergence(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], DOC)).count() == 0


RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("b.a.org", "/", "allow"), ("com", "/de", "block")]


def test_url_rules(spark):
    pick = random.Random(2)
    hosts = ["org", "a.org", "b.a.org", "ba.org", "x.com", "com", "A.ORG", "c.b.a.org:80", ""]
    urls = [f"http://{pick.choice(hosts)}{pick.choice(['', '/', '/x', '/x/', '/X/', '/x/y?q=/x/', '?/x/', '#a', '/de.html'])}"
            for _ in range(300)] + [None, "", "a.org/x/", "x://://", "http://a.org/" + "x/" * 20_000]
    rows = [(k, u, "old", 1) for k, u in enumerate(urls)]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id int, url string, rule string, key int"),
                               spark.createDataFrame(RULES, "host string, path string, verdict string"), "block").collect()
    for r in got:
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
                if f".{lower(host)}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (lower(host), path, *(max(fits)[2:] if fits else (None, "block")))
    assert len(got) == len(rows)


def test_cascade_is_exact_for_many_rules(spark):
    keys = spark.range(30_000).selectExpr("concat('k', id) AS key")
    listed = keys.where("hash(key) % 5 = 0")
    levels = url_rules.cascade(listed, keys, 30_000)
    assert len(levels) > 1
    assert keys.where(url_rules.is_listed(levels, "key")).exceptAll(listed).isEmpty()
    assert listed.where(~url_rules.is_listed(levels, "key")).isEmpty()


def test_short_benchmark_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "Before: one two three, four five six seven after"), (2, "one two three four five six")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "One two three four five six SEVEN"), (8, "")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 9, 7, 7, 1)]


def test_numbers_of_any_length_in_addresses():
    assert disclosure.personal_data("0" * 5000 + "1.2.3.4") == [(0, 1, 5007)]
    assert disclosure.personal_data("9" * 5000 + ".2.3.4") == []
