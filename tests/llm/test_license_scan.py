"""Tests for licence detection in realistic text, and for pruned search against brute force."""

from __future__ import annotations

import random
import textwrap
from itertools import pairwise

import pytest

from pricewright.llm.license_scan import find_licenses
from pricewright.llm.license_templates import standard_templates
from tests.llm.corpus import (
    make_docs_df,
    collect_in_input_order,
    numbered,
    make_edge_case_docs,
    generate_text,
)

LONGEST_TEMPLATES = dict(
    sorted(standard_templates(), key=lambda template: len(template[1]))
)


def dice(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        set(pairwise(text.split())) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_every_template_matches_itself(spark):
    licenses, texts = zip(*standard_templates())
    rows = find_licenses(make_docs_df(spark, enumerate(texts))).collect()
    actual = [
        [(match.license, match.dice) for match in row.license_matches] for row in rows
    ]
    assert actual == [[(license_id, 1.0)] for license_id in licenses]


def test_detects_license_embedded_in_other_text(spark):
    # The copyright holder is fictitious.
    renamed = LONGEST_TEMPLATES["BSD-3-Clause"].replace(
        "the copyright holder", "Nobody Much Ltd"
    )
    header = textwrap.indent(
        f"Copyright 2031 Nobody Much Ltd\n\n{renamed}", "// ", lambda _: True
    )
    notice = "released under the MIT Licence"
    cases = {
        f"{header}\n{generate_text(1, 900)}": ["BSD-3-Clause"],
        f"😀 {generate_text(2, 40)}, {notice}, {generate_text(3, 40)}": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "They were released under the bridge, without any warranty, by the author.": [],
        "Licensed under the Apache": [],
        "License, Version 2.0": [],
    }
    docs = [*enumerate(cases), *make_edge_case_docs()]
    rows = collect_in_input_order(find_licenses(numbered(spark, docs, "licenses")))
    assert [row["licenses"] for row in rows] == [
        *cases.values(),
        *[[]] * len(make_edge_case_docs()),
    ]
    (match,) = rows[1]["license_matches"]
    assert rows[1]["text"][match["start"] : match["end"]] == notice


def test_similar_licenses_are_not_misidentified(spark):
    header = dict(standard_templates()[::-1])["GPL-2.0"]
    cc_notice = (
        "This work is licensed under a Creative Commons {} International License"
    )
    cases = {
        "This project is licensed under the Apache License, Version 1.1": [],
        cc_notice.format("Attribution-NonCommercial 3.0"): [],
        cc_notice.format("Attribution-NonCommercial 4.0"): ["CC-BY-NC-4.0"],
        header.replace("version 2", "version 1"): ["GPL-1.0"],
        header.replace("version 2", "version 9"): [],
        header.replace("GNU General", "GNU Library General"): ["LGPL-2.0"],
        header.replace("GNU General", "GNU Affero General"): [],
        header.replace("This program", "This library"): ["GPL-2.0"],
    }
    for name in (
        "GPL-1.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-3.0",
        "MPL-1.1",
        "CC0-1.0",
        "Apache-2.0",
    ):
        terms = textwrap.fill(
            LONGEST_TEMPLATES[name].partition("END OF TERMS AND CONDITIONS")[0], 50
        )
        cases[
            f"{generate_text(1, 3000)}\n{textwrap.indent(terms, '# ')}\n{generate_text(2, 3000)}"
        ] = [name]
    rows = find_licenses(make_docs_df(spark, enumerate(cases))).collect()
    assert [row.licenses for row in rows] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_causes_no_false_negatives(spark, min_dice):
    rng = random.Random(0)
    templates = {f"L{size}": generate_text(size, size) for size in (3, 6, 12, 25, 60)}

    def add_noise(text: str) -> str:
        words = [word for word in text.split() if rng.random() < 0.93]
        return " ".join(
            words + generate_text(rng.random(), rng.randrange(len(words) + 1)).split()
        )

    texts = [add_noise(text) for text in templates.values() for _ in range(40)]
    rows = find_licenses(
        make_docs_df(spark, enumerate(texts)), [*templates.items()], min_dice
    ).collect()
    padded_df = make_docs_df(
        spark, enumerate(f"{'x y z ' * 9}\n{text}\n{'z y x ' * 9}" for text in texts)
    )
    for row, padded_row in zip(
        rows, find_licenses(padded_df, [*templates.items()], min_dice).collect()
    ):
        assert padded_row.licenses == row.licenses
        assert {
            k
            for k, template in templates.items()
            if dice(row.text, template) >= min_dice
        } <= {*row.licenses}
        for match in row.license_matches:
            passage = row.text[match.start : match.end]
            assert min_dice <= match.dice == dice(passage, templates[match.license])
    assert sum(bool(row.licenses) for row in rows) > 50


def test_empty_input_and_empty_template_list(spark):
    assert find_licenses(make_docs_df(spark, [])).count() == 0
    assert (
        find_licenses(make_docs_df(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )
