"""Text operators against brute force, exact round trips and held-out texts, on small rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ticketlens.llm import (
    dart_minhash,
    fingerprints,
    language,
    licences,
    mixing,
    personal_data,
    quality,
    search,
    sentence_pieces,
    warc,
)
from ticketlens.llm.components import connected_components
from ticketlens.llm.neighbours import with_next_row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i % 3 else "s", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = prose(rng, 200)
    near = " ".join(["changed", *base.split()[1:]])
    return [None, "", " ", "one", base, base, near, prose(rng, 3000), *[prose(rng, 60) for _ in range(20)], "a\n\n  b ▁ 日本 é"]


def jaccard(a: str, b: str) -> float:
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_fingerprints_estimate_similarity(spark, texts):
    docs = table(spark, texts)
    found = with_next_row(docs, "doc_id", {"text": F.coalesce("text", F.lit("")), "b": fingerprints.packed_bins(F.col("text"))}, width=8)
    rows = found.select("*", fingerprints.likeness(F.col("b"), F.col("next_b")).alias("near"), fingerprints.as_hex(F.col("b")).alias("h")).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for i, row in by_id.items():
        assert row.next_text == (texts[(i - 1) % len(texts)] or "")
        assert len(row.h) == fingerprints.BINS * fingerprints.BITS // 4
    assert by_id[5].h == by_id[4].h and by_id[5].near == 1
    assert abs(by_id[6].near - jaccard(texts[6], texts[5])) < 0.1
    assert by_id[10].near < 0.1


def test_near_duplicates_keep_one_of_each(spark, texts):
    docs = table(spark, texts)
    classes = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(docs).collect()}
    assert classes[4] == classes[5] == classes[6] == 4
    assert classes[0] == classes[1] == 0
    assert all(classes[i] == i for i in range(7, len(texts)))
    kept = dart_minhash.one_per_class(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))
    assert dart_minhash.near_duplicate_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("members", [dart_minhash.BLOCK_MEMBERS, 16])
def test_near_copies_among_pages_with_a_long_common_passage(spark, monkeypatch, members):
    monkeypatch.setattr(dart_minhash, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(dart_minhash, "BLOCK_CHARS", members * 2000)
    rng = random.Random(5)
    passage = prose(rng, 250)
    pages = [f"{passage} {prose(rng, 50)}" for _ in range(120)]
    copies = [f"{page} {prose(rng, 3)}" for page in pages[::2]]
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(table(spark, pages + copies)).collect()}
    assert jaccard(pages[0], pages[1]) < 0.8 < jaccard(pages[0], copies[0])
    assert found == {**{i: i for i in range(120)}, **{120 + i: 2 * i for i in range(60)}}


def test_darts_estimate_weighted_similarity():
    rng = random.Random(5)
    errors = []
    for _ in range(60):
        words = prose(rng, 120).split()
        other = [w if rng.random() > 0.04 else "x" for w in words]
        pair = [" ".join(words * 2), " ".join(other * 2)]
        ranks = dart_minhash.earliest_darts(*dart_minhash.weighted_shingles(pair), 2)
        assert dart_minhash.exact_similarity(pair[:1], pair[1:])[0] == pytest.approx(jaccard(*pair))
        errors.append((ranks[0] == ranks[1]).mean() - jaccard(*pair))
    assert abs(np.mean(errors)) < 0.03


def test_encoding_round_trip(spark, texts):
    docs = table(spark, texts)
    encoded = sentence_pieces.encode(docs).cache()
    assert encoded.where("not exact").count() == 0
    assert {r.doc_id: r.text for r in sentence_pieces.decode(encoded).collect()} == dict(enumerate(texts))


def test_encoding_equals_the_merges_of_the_model():
    model = sentence_pieces.model_bytes()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    alphabet = ["the", "ing", "token", "iz", "ation", "e", "s", "t", "a", " ", " ", "  ", "\n", "\t", "é", "日", "漢", "½", "7", ".", "-"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    made += [" " * n + end for n in range(70) for end in ("", "x", "漢")] + ["The tokenization of ingredients"]
    found = sentence_pieces.Encoder(model).encode(made)
    assert [ids.tolist() for ids in found] == own.encode(made)


def test_personal_data_equals_regular_expressions(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("a@.+-0123 4().é٣") for _ in range(rng.randint(0, 50)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == expected
    # An invented key and address.
    rows = spark.createDataFrame([(1, 'x token = "24be64439e3e49cf46b2" a@b.example y'), (2, None), (3, "clean text 12")], "doc_id long, text string")
    assert [r.text for r in personal_data.masked(rows).orderBy("doc_id").collect()] == ['x token = "<ACCOUNT>" <EMAIL> y', None, "clean text 12"]
    assert [r.spans for r in personal_data.span_report(rows).orderBy("doc_id").collect()][1:] == ["", ""]


@pytest.mark.parametrize("value, before, after", [
    # Invented keys, tokens and account numbers.
    ("0123456789abcdef" * 8, "secret=", " and more"),
    ("eyJhbGciOi.eyJzdWIiOiIx" + "MjM0" * 40 + ".c2lnbmF0dXJl_-9", "token: ", ". Next"),
    ("correct horse: 9 batteries!", 'password = "', '" then'),
    ("DE89 3704 0044 0532 0130 00", "IBAN: ", " at the bank"),
    ("GB82WEST12345698765432", "iban=", ", paid"),
    ("1234 5678 9012", "account no: ", " was closed"),
    ("24be64439e3e49cf46b2", '{"token": "', '", "page": 2}'),
    ("24be64439e3e49cf46b2", 'apiKey = "', '"'),
    ("wJalrXUtnFEMI/K7MDENG", "secret_access_key = ", " # made up"),
    ("24be64439e3e.49cf46b2", "Authorization: Bearer ", "\nAccept: any"),
])
def test_identifiers_are_found_to_their_end(value, before, after):
    assert personal_data.mask_text(before + value + after) == f"{before}<ACCOUNT>{after}"


@pytest.mark.parametrize("address, masked", [
    # Invented addresses.
    ("https://x.example/list?page=2&sort=up", "https://x.example/list?page=2&sort=up"),
    ("https://x.example/a?page=2&user_name=ann&x=1#top", "https://x.example/a?page=2&user_name=<URL>&x=1#top"),
    ("ftp://ann:pass@host/file", "ftp://<URL>@host/file"),
    ("see http://x.example/?q=ann%40b.example now", "see http://x.example/?q=<URL> now"),
])
def test_only_telling_parts_of_web_addresses_are_masked(address, masked):
    assert personal_data.mask_text(address) == masked


def test_quality_learns_from_a_table_of_labels(spark):
    rng = random.Random(8)
    texts = [prose(rng, 40).capitalize() + "." if i % 3 else "#$%& 11 22 " * 20 for i in range(120)]
    # The first text and label are missing, and one labelled document does not exist.
    labels = [(0, None), (999, 1), *[(i, int(i % 3 > 0)) for i in range(1, 90)]]
    documents = table(spark, [None, *texts[1:]])
    model = quality.train_with_labels(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r.score for r in quality.score(documents.where("doc_id >= 90"), model).collect()}
    assert all((score > 0.5) == (i % 3 > 0) for i, score in found.items())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(documents, quality.train_with_labels(documents, none)).count() == 120


def test_quality_learns_from_examples(spark):
    rng = random.Random(4)
    good = [f"{prose(rng, 80).capitalize()}." for _ in range(120)]
    bad = [" ".join(f"{w}!! $$$" for w in prose(rng, 40).upper().split()) for _ in range(40)]
    model = quality.fit(good[:90], bad[:30])
    assert quality.probabilities(good[90:], model).min() > quality.KEEP_SCORE > quality.probabilities(bad[30:], model).max()
    scored = quality.score(table(spark, [None, "", good[0] * 50]).withColumn("score", F.lit("own")), model).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in scored) and scored[2].score > 0.3


def test_language_by_compression(spark):
    rng = random.Random(6)
    words = [prose(rng, 60).split() for _ in range(2)]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=50)), "xy"[i % 2]) for i in range(80)]
    model = language.train(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"), "text", "lang")
    asked = spark.createDataFrame([r[:2] for r in rows[60:]] + [(100, None), (101, "12 ! ½²Ⅷ"), (102, "")], "doc_id long, text string")
    found = {r.doc_id: r.closest for r in language.identify(asked, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows[60:])
    assert found[100] == found[101] == found[102] == "und"
    assert language.letters_only("हिन्दी, 1") == "हिन्दी "


def test_search_equals_scoring_everything(spark, texts):
    rng = random.Random(7)
    texts = [*texts, *[prose(rng, rng.randint(1, 80), "abc") for _ in range(300)], "abc abc", "abc abc"]
    docs = table(spark, texts).select("doc_id", "text")
    found = search.top_matches(docs, docs.where("doc_id % 20 = 0"), top=5).collect()
    words = [Counter((t or "").lower().split()) for t in texts]
    mean = sum(map(Counter.total, words)) / len(words)
    held = Counter(w for c in words for w in c)
    for query in range(0, len(texts), 20):
        scores = []
        for doc, counts in enumerate(words):
            norm = search.K1 * (1 - search.B + search.B * counts.total() / mean)
            score = sum(n * math.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5)) * counts[w] * (search.K1 + 1) / (counts[w] + norm)
                        for w, n in words[query].items() if counts[w])
            if score:
                scores.append((-round(score, 7), doc))
        mine = sorted((r["rank"], -round(r.score, 7), r.doc_id) for r in found if r.query_id == query)
        assert [m[1:] for m in mine] == sorted(scores)[:5]


def test_licences_in_held_out_wording(spark):
    rng = random.Random(8)
    model = licences.fit([prose(rng, 50) for _ in range(100)])
    text = f"{prose(rng, 30)}\nReleased under the MIT License.\nthe license of the place\n{prose(rng, 90)}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "We licensed this under the Apache License, Version 2.0!")], "doc_id long, text string")
    found = licences.scan(docs, model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.family) for r in found] == [(1, "mit"), (4, "apache")]
    assert text[found[0].start : found[0].end] == "Released under the MIT License."


def test_search_of_many_queries_takes_little_time_for_each():
    rng = np.random.default_rng(5)
    terms, docs = 600, 1280
    held = rng.random((terms, docs)) < 0.3
    shard = {"docs": np.arange(docs), "lengths": held.sum(axis=0), "terms": np.arange(terms), "starts": np.r_[0, np.cumsum(held.sum(axis=1))[:-1]],
             "places": np.nonzero(held)[1], "counts": np.ones(held.sum(), np.int32)}
    queries = [(q, np.arange(terms, dtype=np.uint64), rng.random(terms)) for q in range(400)]
    best, began = {}, time.process_time()
    search.search_shard(shard, queries, 180.0, best)
    took, norm = time.process_time() - began, search.K1 * (1 - search.B + search.B * shard["lengths"] / 180)
    for q, _, weights in queries:
        scores = np.round(weights @ (held * (search.K1 + 1) / (1 + norm)), 9)
        assert best[q][0].tolist() == np.lexsort((np.arange(docs), -scores))[:10].tolist()
    # Reading every posting again for each query takes several times as long as one pass over the postings.
    began = time.process_time()
    for _ in queries:
        np.bincount(shard["places"], np.repeat(weights, held.sum(axis=1)), docs)
    assert took < 2 * (time.process_time() - began)


@pytest.mark.parametrize("line, family", [
    ("All rights reserved.", "proprietary"), ("Licensed under CC BY-NC 4.0.", "creative-commons"), ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl"), ("They had all rights to the house.", None)])
def test_short_licence_lines(line, family):
    rng = random.Random(8)
    model = licences.fit([prose(rng, 50) for _ in range(100)])
    assert [f for _, _, f, _ in licences.scan_text(f"one\n{line}\ntwo", model)] == ([family] if family else [])


def test_every_licence_of_a_line_is_reported():
    rng = random.Random(8)
    model = licences.fit([prose(rng, 50) for _ in range(100)])
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    text = f"{prose(rng, 100)} {mit} {prose(rng, 100)} {apache} {prose(rng, 100)}"
    found = licences.scan_text(text, model)
    assert [f for _, _, f, _ in found] == ["mit", "apache"]
    assert mit[:-1] in text[found[0][0] : found[0][1]] and apache[:-1] in text[found[1][0] : found[1][1]]
    assert max(end - start for start, end, _, _ in found) < len(text) / 3
    both = licences.scan_text("Released under the MIT License or the Apache License, Version 2.0.", model)
    assert sorted(f for _, _, f, _ in both) == ["apache", "mit"]


@pytest.fixture(scope="module")
def licence_model():
    rng = random.Random(8)
    return licences.fit([prose(rng, 50) for _ in range(100)])


def test_every_template_names_its_family(licence_model):
    found = {t: [f for _, _, f, _ in licences.scan_text(t, licence_model)] for templates in licences.TEMPLATES.values() for t in templates}
    assert found == {t: [family] for family, templates in licences.TEMPLATES.items() for t in templates}


def test_notices_in_short_lines_are_whole_statements(licence_model):
    rng = random.Random(9)
    for family, notice in [("bsd", licences.NOTICES["bsd"][0]), ("lgpl", licences.NOTICES["lgpl"][1]), ("isc", licences.NOTICES["isc"][0])]:
        words = notice.split()
        lines = "\n".join("# " + " ".join(words[i : i + 4]) for i in range(0, len(words), 4))
        text = f"{prose(rng, 12)}\n{lines}\n{prose(rng, 12)}\n\n{prose(rng, 12)}"
        ((start, end, found, _),) = licences.scan_text(text, licence_model)
        assert found == family and " ".join(text[start:end].replace("#", " ").split()) == notice.rstrip(".")


@pytest.mark.parametrize("filler", ["a b ", "..", "- "])
def test_time_to_scan_a_long_line_grows_with_its_length(licence_model, filler):
    notice = "Released under the MIT License."
    began = time.process_time()
    found = licences.scan_text(f"{notice}\n\n{filler * 200_000}", licence_model)
    assert [family for _, _, family, _ in found] == ["mit"] and time.process_time() - began < 20


def test_archives_store_equal_pages_once(spark, tmp_path):
    bodies = ["same", "same", None, "", "a\r\n\r\nb", "é", "same"]
    pages = spark.createDataFrame([(i, f"http://x/{i}" if i else None, b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_resolved(spark, folder).collect()}
    last = {b or "": i for i, b in enumerate(bodies)}
    for i, body in enumerate(bodies):
        data, first = (body or "").encode(), last[body or ""]
        expected = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first)
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to) == expected


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * 20, "en" if i % 4 else "fr", "a" if i % 3 else None, 0) for i in range(6000)]
    plan = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), {"lang": {"en": 0.5, "fr": 0.5}}, keep=0.3)
    shares = {r.lang: r.t for r in plan.where("chosen").groupBy("lang").agg(F.sum("tokens").alias("t")).collect()}
    assert shares["en"] / sum(shares.values()) == pytest.approx(0.5, abs=0.04)
    assert sum(shares.values()) == pytest.approx(0.3 * 6000 * 21, rel=0.08)
    assert plan.count() == 6000 and mixing.sampling_plan(plan.drop("topic").limit(0)).count() == 0


def test_mixing_uses_the_topics_of_the_documents(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "'w w w' AS text", "'en' AS lang", "'s' AS source", "if(id % 4 = 0, 'law', 'art') AS topic")
    chosen = mixing.sampling_plan(rows, {"topic": {"law": 0.5, "art": 0.5}}, keep=0.4).where("chosen")
    counts = {r.topic: r["count"] for r in chosen.groupBy("topic").count().collect()}
    assert set(counts) == {"law", "art"} and counts["law"] == pytest.approx(counts["art"], rel=0.2)


def test_contracted_links_connect_the_same_texts(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300, 330)) for _ in range(250)] + [(n, p) for n in range(1000, 1400) for p in range(2000, 2030)]
    table_of = spark.createDataFrame(links, "a long, b long")
    fewer = dart_minhash._contracted(table_of)
    assert fewer.count() < 250 + 400 + 30
    assert sorted(connected_components(fewer).collect()) == sorted(connected_components(table_of).collect())
