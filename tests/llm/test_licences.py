"""Licence scan against comparing every block with every template."""

import random
import re

from fieldops.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_join_finds_what_all_comparisons_find():
    rng = random.Random(3)
    index = licences.TemplateIndex({w: rng.randrange(9) for w in licences._VOCABULARY})
    hits = 0
    for _ in range(300):
        notice = [w for w in licences.words(rng.choice(list(licences.TEMPLATES.values()))) if rng.random() < 0.85]
        text = [b"x%d" % rng.randrange(50) for _ in range(rng.randrange(200))]
        text[rng.randrange(len(text) + 1):0] = notice
        want = {label for label, t in licences._TEMPLATES.items() for step in [licences._STEPS[label]]
                for b in range(-1, len(text) // step + 1)
                if 100 * len(t & set(text[max(0, b * step):(b + 2) * step])) >= licences.CONTAINMENT * len(t)}
        assert set(index.matches(text)) == want
        hits += bool(want)
    assert hits > 100


def test_phrases_and_odd_rows(spark):
    texts = [None, "", "Released under the MIT-License. cc by cc BY", "apache\nlicense É" + " w" * 300, "gnu general public",
             licences.TEMPLATES["bsd"], "mit license", "mit license"]
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "cc by", 5)],
                                  "doc_id long, text string, score int")
    got = licences.scan(frame).collect()
    for r, text in zip(got, [*texts, "cc by"]):
        found = plain_words(text)
        starts = [i for p in licences.PHRASES for i in range(len(found)) if found[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(found), len(starts), min(starts, default=None), max(starts, default=None))
    assert [r.labels for r in got] == ["", "", "cc-by,mit", "apache", "", "bsd", "mit", "mit", "cc-by"]
    assert licences.scan(frame.limit(0)).count() == 0


def test_reworded_notices_without_any_phrase(spark):
    # Notices made up for the test: real ones with words changed, inside other text.
    filler = " lorem ipsum" * 60
    notices = {
        "mit": licences.TEMPLATES["mit"].replace("any person", "everybody").replace("merge, ", ""),
        "zlib": licences.TEMPLATES["zlib"].upper().replace("ANYONE", "all"),
        "isc": licences.TEMPLATES["isc"].replace(",", "\n").replace("fee", "charge"),
        "": " ".join(licences.TEMPLATES["mit"].split()[:14]),
    }
    frame = spark.createDataFrame([(i, filler + " " + t + filler) for i, t in enumerate(notices.values())],
                                  "doc_id long, text string")
    got = sorted(licences.scan(frame).collect())
    assert [r.labels for r in got] == list(notices) and {r.base_labels for r in got} == {""}
    assert all(0.8 <= r.score < 1 for r in got[:3]) and got[3].score == 0


def test_each_notice_matches_its_own_licence_only():
    index = licences.TemplateIndex({})
    for label, text in licences.TEMPLATES.items():
        assert index.matches(licences.words(text)) == {label: 1.0}
