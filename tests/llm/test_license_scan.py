"""License notices in made-up texts, against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

from lexrel.llm.license_scan import BLOCK_SIZE, MIN_SHARE, TEMPLATES, Template, find_licenses, license_report

SCHEMA = "doc_id long, text string, licenses string, n_words string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def places_by_every_block(text: str | None, template: Template) -> list[int]:
    """First words of all blocks that match the template."""
    words, own = words_of(text), words_of(template.text)
    width = len(own) if template.exact else int(len(own) * BLOCK_SIZE)
    found = []
    for first in range(len(words) if template.exact else max(1, len(words) - width + 1)):
        block = words[first : first + width]
        if block == own if template.exact else len(set(block) & set(own)) >= MIN_SHARE * len(set(own)) - 1e-9:
            found.append(first)
    return found


def edited(draw: random.Random, text: str) -> str:
    """The text with some words left out, added or moved, in random prose."""
    words = text.split()
    for _ in range(draw.randrange(5)):
        at = draw.randrange(len(words))
        change = draw.randrange(3)
        if change == 0 and len(words) > 1:
            words.pop(at)
        elif change == 1:
            words.insert(at, draw.choice(["new", "the", "License"]))
        else:
            words.append(words.pop(at))
    prose = [draw.choice(["the", "of", "software", "license", "terms", "under", "tree", "river"]) for _ in range(60)]
    return " ".join(prose[:30] + words + prose[30:])


def test_notices_equal_those_of_every_block(spark):
    draw = random.Random(8)
    texts = [edited(draw, template.text) for template in TEMPLATES for _ in range(12)]
    texts += [None, "", "mit", "MIT license, mit LICENSE mit-license", "general public public license", "tree " * 50_000 + "Apache License"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    for template in TEMPLATES:
        found = {r.doc_id: r for r in find_licenses(docs, [template]).collect()}
        for i, text in enumerate(texts):
            places = places_by_every_block(text, template)
            assert found[i].n_words == len(words_of(text))
            if template.exact:
                assert [n.first_word for n in found[i].licenses] == places
            else:
                assert bool(found[i].licenses) == bool(places), (template, text)


def test_report(spark):
    texts = ["Released under the MIT License. The MIT license!", "Licensed under CC BY-NC 4.0.", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    found = [tuple(r) for r in license_report(find_licenses(docs)).orderBy("doc_id").collect()]
    assert found[0] == (0, 8, 2, 3, 6, "mit", "mit", 1.0)
    assert found[1] == (1, 7, 0, None, None, "", "cc-by-nc", 1.0)
    assert found[2] == (2, 0, 0, None, None, "", "", 0.0)
    assert found[3][1:] == found[0][1:]
    assert find_licenses(docs.limit(0)).collect() == []
