"""Document operators against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickflow.llm import exact_copies, host_rules, languages, mixing, near_copies, packing, personal_data, quality, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, lang string, source string, gone_id string, copies string, size string"


def _docs(spark, rows):
    """Documents with columns that have names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, src, "x", "y", "z") for i, t, lang, src in rows], COLUMNS)


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, ties, nulls, odd characters and long texts."""
    rng = random.Random(3)
    texts = [_words(rng, rng.randint(1, 120)) for _ in range(60)]
    long = _words(rng, 5_000)
    texts += [texts[0], texts[0].upper(), texts[0], None, "", " \n", "one", "ONE", "É one", "é one", "\U0001F600 smile", long]
    for base in (texts[5], long):
        for _ in range(12):
            words = base.split(" ")
            for at in rng.sample(range(len(words)), max(1, len(words) // 100)):
                words[at] = "edited"
            texts.append(" ".join(words))
    made = [(i, t, "ab"[i % 2], [None, "s1", "s2", "s3"][i % 4]) for i, t in enumerate(texts)]
    return [*made, made[3], (None, "no id", None, None)]


def test_exact_copies(spark, rows):
    def key(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    groups = {}
    for i, t, _, _ in rows:
        groups.setdefault(key(t), []).append(i)
    keep = {k: max(v, key=lambda i: (i is not None, i or 0)) for k, v in groups.items()}
    got = exact_copies.find_copies(_docs(spark, rows), hash_all=True).collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, hashlib.sha256(key(t).encode()).hexdigest(), keep[key(t)], len(groups[key(t)]), i == keep[key(t)])
        for i, t, _, _ in rows
    )
    left = exact_copies.drop_copies(_docs(spark, rows))
    assert left.columns == _docs(spark, rows).columns
    assert {r.doc_id for r in left.collect()} == set(keep.values())


def test_texts_that_share_an_id_stay(spark):
    rows = [(None, "Copied"), (None, "only here"), (None, "also here"), (None, "also here"), (1, "copied"), (1, "other"),
            (2, "COPIED"), (2, "copied"), (2, "more"), (3, "more")]
    left = exact_copies.drop_copies(_docs(spark, [(i, t, "a", "s") for i, t in rows])).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in left) == Counter(
        [(None, "only here"), (None, "also here"), (1, "other"), (2, "copied"), (3, "more")]
    )


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies(spark, rows, words, percent):
    sets = {}
    for i, t, _, _ in rows:
        w = WORD.findall((t or "").encode().lower().decode())
        sets[i] = {tuple(w[a:a + words]) for a in range(max(1, len(w) - words + 1))} if w else set()
    ids = sorted(i for i in sets if i is not None)
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_copies.near_copies(_docs(spark, rows), words=words, percent=percent).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(sets[i]), root.get(i)) for i, _, _, _ in rows)
    assert len(set(root.values())) < len(ids) - 20


def test_spanning_trees_leave_no_link_out(spark, monkeypatch):
    """A chain of texts where only neighbours link, among common shingles."""
    rng = random.Random(5)
    words = _words(rng, 400).split(" ")
    texts = [" ".join(words[8 * i:8 * i + 200]) for i in range(25)]
    monkeypatch.setattr(near_copies, "COSTLY_DOCS", 2)
    got = near_copies.near_copies(_docs(spark, [(i, t, "a", "s") for i, t in enumerate(texts)]), words=3, percent=90)
    assert {r.component_id for r in got.collect()} == {0}


def test_mix_meets_its_targets(spark, rows):
    docs = _docs(spark, rows)
    got = mixing.mix(docs, block_docs=7).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _, _ in rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    longest = max(r.size for r in got)
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= longest / 2
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix(docs, block_docs=7).collect()))
    assert mixing.take_mix(docs).columns == docs.columns


def test_flight_keeps_both_totals():
    units = [(random.Random(i).randint(1, 900), 0.4) for i in range(500)]
    settled, left = mixing.fly(units, random.Random(1))
    p = [settled.get(i, dict(left).get(i)) for i in range(500)]
    assert len(left) <= 2 and sum(p) == pytest.approx(200)
    assert sum(s * q for (s, _), q in zip(units, p)) == pytest.approx(0.4 * sum(s for s, _ in units))


def test_windows_hold_no_conflict(spark, rows):
    placed = packing.pack(_docs(spark, rows), window=300, per_source=2).collect()
    texts = {i: t for i, t, _, _ in rows}
    covered, windows = Counter(), {}
    for r in placed:
        covered[r.doc_id] += r.n_words
        windows.setdefault(r.window_id, []).append(r)
    for i, n in Counter(i for i, _, _, _ in rows).items():
        assert covered[i] == n * len(WORD.findall(texts[i] or ""))
    for held in windows.values():
        held.sort(key=lambda r: (r.window_start, r.n_words))
        assert all(a.window_start + a.n_words <= b.window_start for a, b in zip(held, held[1:]))
        assert held[-1].window_start + held[-1].n_words <= 300
        assert max(Counter(r.source for r in held if r.source).values(), default=0) <= 2
        pieces = [((texts[r.doc_id] or "").lower(), r.piece) for r in held if r.n_words]
        assert len(set(pieces)) == len(pieces)


def test_tightest_compatible_window_wins():
    placed = packing.best_fit([(7, 1, 0), (5, 2, 0), (3, 1, 0), (3, 2, 0)], window=10, per_source=1)
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 7)]


def test_host_rules(spark):
    good, bad = _words(random.Random(1), 80), "again and again " * 40
    rows = [(i, bad if i < 95 else good, "a", "spam") for i in range(100)]
    rows += [(100 + i, bad if i == 0 else good, "a", "press") for i in range(100)] + [(300, good, "a", None), (301, None, "a", "tiny")]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in host_rules.judge(_docs(spark, rows)).collect()}
    assert kept[97] == (False, False) and kept[150] == (False, True) and kept[300] == (False, True)
    assert kept[0] == kept[301] == (True, False)
    assert host_rules.text_stats("a b c a b c\n# x\n# x\n") == (10, 10, 2, 1, 6)


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, 40, "abcdefgh" if i % 2 else "mnopqrst"), "ab"[i % 2], "s") for i in range(80)]
    model = languages.learn(_docs(spark, rows))
    odd = [(100, _words(rng, 30, "abcdefgh"), None, None), (101, None, None, None), (102, "12 + 3", None, None)]
    got = {r.doc_id: r.lang_pred for r in languages.identify(_docs(spark, odd), model).collect()}
    assert got == {100: "b", 101: "und", 102: "und"}
    codes = languages.codewords(9)
    assert len({tuple(c) for c in codes}) == 9
    assert languages.learn(_docs(spark, odd)).predict("text") == ("und", 0.0)


def test_copies_do_not_change_what_is_learned(spark):
    """Two languages of few texts, one of them copied a thousand times."""
    rng = random.Random(8)
    rows = [(i, _words(rng, 40, "abcdefgh" if i % 2 else "mnopqrst"), "ab"[i % 2], "s") for i in range(20)]
    copied = [row for row in rows for _ in range(1_000 if row[2] == "a" else 1)]
    once, often = (languages.learn(_docs(spark, r), sample_docs=10) for r in (rows, copied))
    assert often.languages == ["a", "b"]
    assert (once.weights == often.weights).all()


def test_texts_stay_where_no_language_is_named(spark):
    texts = ["some words", "é", "12 + 3", "", None, "\u8a9e"]
    left = languages.drop_unknown(_docs(spark, [(i, t, None, "s") for i, t in enumerate(texts)]))
    assert {r.doc_id for r in left.collect()} == {0, 1, 5}


def test_quality_rules(spark):
    rng = random.Random(4)
    rows = [(i, _words(rng, 60) if i % 3 else "BUY $$$ NOW " * 20, "a", "s") for i in range(150)] + [(999, None, "a", "s")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id bigint, label int")
    got = {r.doc_id: r.score for r in quality.score(_docs(spark, rows), labels, F.lit(True)).collect()}
    assert len(got) == 151 and all(0 <= x <= 1 for x in got.values())
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(100, 150))


def test_secrets(spark):
    rng = random.Random(6)
    alphabet = secrets.ENCODINGS["base62"]
    rows = [(i, f"{_words(rng, 20)} {''.join(rng.choices(alphabet, k=40))} {_words(rng, 20)}", "a", "s") for i in range(60)]
    # Made-up credentials.
    rows += [(100, "token=token:abcdef PassWd = 'hunter22' AKIA" + "A" * 16 + " " + "0f" * 12, "a", "s"), (101, None, "a", "s")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(_docs(spark, rows)).collect()}
    assert got[100] == [("assign", 19, 37), ("access", 39, 59), ("hex", 60, 84)] and got[101] == []
    assert sum(any(kind == "base62" for kind, _, _ in got[i]) for i in range(60)) >= 50


def test_hopeless_candidates_do_not_lower_the_limit(spark):
    rows = [("hex", 12, 0.0, 0.0)] * 1_000 + [("hex", 12, 0.5, 0.5)] * 30 + [("hex", 12, 0.0, 0.5)] * 10
    rows += [("base62", 12, 0.5, 0.0)] * 30
    found = secrets.score_limits(spark.createDataFrame(rows, "kind string, width int, score double, decoy double"), 0.05)
    assert [(r.kind, r.least) for r in found.collect()] == [("base62", 0.5)]


def test_personal_data(spark):
    # Made-up addresses, numbers and accounts.
    text = ("é a@b.com_x@y.org 1.2.3.256 10.0.0.1, 4111 1111 1111 1111 +1 (555) 010-0000 "
            "GB82 WEST 1234 5698 7654 32 ssn 123-45-6789 or 123-45-6789 " + "7" * 30_000)
    rows = personal_data.find_personal_data(_docs(spark, [(1, text, "a", "s"), (2, None, "a", "s")])).collect()
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in rows}
    assert found[2] == []
    assert found[1][:5] == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "10.0.0.1"),
                            ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0000")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[1] and [k for k, _ in found[1]].count("ssn") == 2


def test_context_reaches_over_a_list(spark):
    # Made-up numbers.
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    texts = ["ssn 123-45-6789 or 234-56-7890", "ssn: " + ", ".join(numbers), "part " + ", ".join(numbers),
             f"ssn {numbers[0]} {'and so on ' * 6}{numbers[1]}"]
    rows = personal_data.find_personal_data(_docs(spark, [(i, t, "a", "s") for i, t in enumerate(texts)])).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "ssn"] for r in rows}
    assert found == {0: ["123-45-6789", "234-56-7890"], 1: numbers, 2: [], 3: numbers[:1]}


def test_accounts_end_where_their_country_says(spark):
    # Made-up invoices with well-known sample accounts.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = {
        f"{german} BIC COBADEFFXXX": [german], f"{german} {british} 2024": [german, british],
        f"{german.replace(' ', '')} EUR": [german.replace(" ", "")], f"ES12 1234 5678 {german}": [german],
        "DE89 3704 0044 0532 0130 01 BIC": [], german + "0": [],
    }
    docs = _docs(spark, [(i, t, "a", "s") for i, t in enumerate(texts)])
    rows = personal_data.find_personal_data(docs).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in rows}
    assert [[t[a:b] for a, b in found[i]] for i, t in enumerate(texts)] == list(texts.values())


def test_no_documents(spark):
    docs = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    for result in (
        exact_copies.find_copies(docs), near_copies.near_copies(docs), mixing.mix(docs), mixing.take_mix(docs),
        packing.pack(docs), host_rules.judge(docs), languages.identify(docs, languages.learn(docs)),
        languages.drop_unknown(docs), quality.score(docs, labels, F.lit(True)), secrets.find_secrets(docs),
        personal_data.find_personal_data(docs),
    ):
        assert result.count() == 0
