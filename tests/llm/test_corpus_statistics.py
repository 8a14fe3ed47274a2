"""Filter audits and collocations on small made-up rows, against plain Python versions."""

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from churnwise.llm import collocations, filter_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n, seed=5):
    """Random texts with odd white space, marks, capitals, copies, nulls and empty texts."""
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "NEW", "a", "of", "é", "中文", "x\xa0y", "12", "#1", "|"]
    gaps = [" ", " ", " ", " ", "  ", "\t", "\n", ". ", ",", "\x0b", "! "]
    texts = [None, "", " ", ".", "new york", "a. b"]
    while len(texts) < n:
        size = draw.choice([1, 3, 30, 60, 200])
        texts.append(draw.choice(texts) if draw.random() < 0.2 else
                     "".join(draw.choice(words[:draw.choice([3, 13])]) + draw.choice(gaps) for _ in range(size)))
    return texts


def test_shapley_weights_equal_their_definition():
    weights = filter_audit.shapley_weights(4)
    removed = [Fraction(random.Random(s).randint(0, 99)) if s else Fraction(0) for s in range(16)]
    for i in range(4):
        by_order = []
        for order in itertools.permutations(range(4)):
            before = sum(1 << j for j in order[:order.index(i)])
            by_order.append(removed[before | 1 << i] - removed[before])
        assert sum(w * v for w, v in zip(weights[i], removed)) == sum(by_order) / 24


def plain_audit(rows, labels):
    """The audit by applying the filters in every order, one document after the other."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    failed = []
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": doc_id is not None and first[text] < doc_id}
        good, toxic = labels.get(doc_id, (0, 0))
        failed.append((part or "", {c for c, bad in fails.items() if bad}, good == 1, toxic == 1))
    out, due = {}, Counter()
    for part in {row[0] for row in failed}:
        for order in itertools.permutations("ABCDE"):
            left = [row for row in failed if row[0] == part]
            for step, c in enumerate(order, 1):
                fail = [row for row in failed if row[0] == part and c in row[1]]
                gone = [row for row in left if c in row[1]]
                left = [row for row in left if c not in row[1]]
                due[part, c] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fail) - len(gone), sum(row[1] == {c} for row in fail),
                    sum(row[2] for row in gone), sum(row[3] for row in gone)]
    return {key: (*found, due[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def test_filter_audit_equals_applying_the_filters(spark):
    texts = made_up_texts(90)
    rows = [(k % 80 if k % 9 else None, text, [None, "", "web", "books"][k % 4]) for k, text in enumerate(texts)]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 80, 3)}
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, failed string")
    marked = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit_filters(docs, marked).collect()}
    assert found == plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marked).count() == 0


def plain_collocations(rows, least, top):
    """Phrases counted in plain dictionaries."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        found = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in found.items():
            if any(100 * b >= 50 * a for longer, b in found.items() if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [collocations.LEAF_BUDGET, 40])
def test_collocations_equal_plain_counts(spark, budget):
    """Also with a budget so small that prefixes are extended to whole phrases."""
    rows = [([None, "en", "und", "fr"][k % 4], text) for k, text in enumerate(made_up_texts(120, 6))]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, f int, prefix string")
    found = collocations.collocations(docs, least=4, top=25, leaf_budget=budget).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 25)
    assert collocations.collocations(docs.limit(0)).count() == 0
