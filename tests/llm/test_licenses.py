"""Licence notices equal a search that compares every run of words with every phrase."""

import random
import re

from pyspark.sql import functions as F

from atelier.llm import jobs, licenses


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_labels(text):
    words, labels = plain_words(text), set()
    for phrase, name in licenses.NOTICES.items():
        most, length = len(phrase) // licenses.CHARACTERS_PER_EDIT, len(phrase.split())
        for start in range(len(words)):
            for end in range(start + 1, min(len(words), start + length + most) + 1):
                run = " ".join(words[start:end])
                if abs(len(run) - len(phrase)) <= most and distance(run, phrase) <= most:
                    labels.add(name)
    return labels


def misspelt(rng, phrase):
    letters = list(phrase)
    for _ in range(rng.randrange(len(phrase) // licenses.CHARACTERS_PER_EDIT + 3)):
        at = rng.randrange(len(letters))
        letters[at] = rng.choice(["", "x", letters[at] * 2, " ", "é"])
    return "".join(letters)


# Invented texts with good, misspelt and repeated notices.
def made_up_texts():
    rng = random.Random(8)
    fill = ["public", "the", "License,", "été", "of", "mit", "general", "1.0", "rights"]
    texts = [None, "", " ,.", "MIT License", "submit license", "mit-LICENSE mit license\nMIT  license", "Mit licence", "É" * 40 + " apache\tlicense. " + "x " * 50_000 + "Apache License"]
    for _ in range(250):
        notices = [misspelt(rng, rng.choice(list(licenses.NOTICES))) for _ in range(rng.randrange(3))]
        texts.append(" ".join(rng.choices(fill, k=rng.randrange(8)) + notices + rng.choices(fill, k=rng.randrange(8))))
    return texts


def test_labels_and_spans_equal_a_plain_search(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, notices string")
    for i, (n_words, notices) in frame.select("doc_id", licenses.license_notices(F.col("text"))).collect():
        assert n_words == len(plain_words(texts[i]))
        if i != 7:
            assert {n.license for n in notices} == plain_labels(texts[i]), texts[i]
        for n in notices:
            run = " ".join(plain_words(texts[i][n.start : n.end]))
            assert distance(run, n.phrase) == n.edits and plain_words(texts[i])[n.word] == run.split()[0]


def test_exact_places(spark, tmp_path):
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.scan_licenses(spark, str(tmp_path)).collect():
        words = plain_words(texts[row.doc_id])
        places = {
            (i, licenses.NOTICES[p]) for p in jobs.EXACT_NOTICES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        }
        starts = [i for i, _ in places]
        assert (row.n_base, row.first_word, row.last_word) == (len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({name for _, name in places}))
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} and 0 <= row.score <= 1
    assert frame.limit(0).select(licenses.license_notices(F.col("text"))).count() == 0
