from __future__ import annotations

import random
import re
import textwrap
import time
from collections import Counter
from itertools import combinations, pairwise

import pytest

from doorplate.llm import jobs, licenses
from doorplate.llm.license_templates import (
    PASSAGES,
    TITLES,
    load_full_text,
    standard_templates,
)
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)


def brute_force_best_match(words, templates):
    """Compare every word span with every template and return the best (margin, licence), or None.

    The margin is the bigram overlap in excess of what the Dice threshold requires.
    """
    matches = []
    for name, template in templates:
        template_bigrams = Counter(pairwise(re.findall(r"\w+", template)))
        required_word = re.search(r"\{(\w+)\}", template)[1]
        for start, end in combinations(range(len(words) + 1), 2):
            if required_word in words[start:end]:
                span_bigrams = Counter(pairwise(words[start:end]))
                matches.append(
                    (
                        2 * (span_bigrams & template_bigrams).total()
                        - 0.8 * (span_bigrams.total() + template_bigrams.total()),
                        name,
                    )
                )
    return max((match for match in matches if match[0] > -1e-9), default=None)


def collect_license_names(spark, texts):
    rows = (
        licenses.scan_licenses(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [[notice.license for notice in row.licenses] for row in rows]


def test_job_identifies_every_license_notice(spark, corpus_dir, texts):
    marker_to_license = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-Proprietary",
    }
    expected = {
        doc_id: ",".join(
            sorted(
                marker_to_license[marker]
                for marker in marker_to_license
                if marker in text
            )
        )
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_notices(spark, corpus_dir).collect()
    } == expected


def test_best_notice_matches_brute_force(spark):
    # The licences and their perturbed notices are synthetic.
    rng, samples = random.Random(0), []
    bodies = [
        generate_text(n // 2, 12 + 5 * n, 30).replace(".", "").split() for n in range(4)
    ]
    templates = [
        (f"L{n}", " ".join([*body[:5], f"{{{'q' * (n + 1)}}}", *body[5:]]))
        for n, body in enumerate(bodies)
    ]
    for n in range(200):
        notice = re.findall(r"\w+", templates[n % 4][1])
        for i in rng.choices(range(len(notice)), k=n % 5):
            notice[i : i + rng.randrange(3)] = rng.choices(
                bodies[3], k=rng.randrange(3)
            )
        samples.append(
            [
                *rng.choices(bodies[3], k=n % 7),
                *notice,
                *rng.choices(bodies[3], k=n % 9),
            ]
        )
    rows = licenses.scan_licenses(
        make_corpus(spark, enumerate(map(" ".join, samples))), templates
    ).collect()
    assert 100 < sum(bool(row.licenses) for row in rows) < 190
    for row in rows:
        expected = brute_force_best_match(samples[row.doc_id], templates)
        assert bool(row.licenses) == bool(expected)
        for name, dice, start, end in row.licenses[:1]:
            total_bigrams = end - start - 1 + len(bodies[int(name[1:])])
            assert ((dice - 0.8) * total_bigrams, name) == (
                pytest.approx(expected[0], abs=1e-9),
                expected[1],
            )


def test_notice_resolves_to_correct_license_or_unknown(spark):
    # These notices are synthetic.
    expected = {
        "This work is licensed under the EUPL.": ["unknown"],
        "This work is licensed under the EUPL v1.2.": ["EUPL-1.2"],
        "This work is licensed under the WTFPL.": ["WTFPL"],
        PASSAGES["Apache-2.0"].replace("2.0", "1.1"): ["Apache-1.1"],
        PASSAGES["Apache-2.0"].replace("2.0", "2.1"): ["unknown"],
        "Released under the GPLv3. Parts are under the GPL.": ["GPL-3.0", "unknown"],
        "Licensed under CC BY-SA 2.5": ["CC-BY-SA-2.5"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR ISC": [
            "GPL-2.0",
            "ISC",
        ],
        "SPDX-License-Identifier: MIT-CMU": ["unknown"],
        f"Copyright Acme. All rights reserved. {PASSAGES['BSD-2-Clause']}": [
            "BSD-2-Clause"
        ],
        "Unlike the Mozilla Public License 2.0, this essay is short.": [],
    }
    assert dict(zip(expected, collect_license_names(spark, expected))) == expected


def test_identifies_full_texts_when_truncated_or_concatenated_but_not_retitled(spark):
    texts = {name: load_full_text(name) for name in TITLES}
    truncated = [
        text[: len(text) * 4 // 5].replace("Franklin", "Temple")
        for text in texts.values()
    ]
    retitled = (
        texts["GPL-3.0"].replace("GENERAL", "IMAGINARY").replace("General", "Imaginary")
    )
    *truncated_names, concatenated_names, retitled_names = collect_license_names(
        spark, [*truncated, "\n".join(texts.values()), retitled]
    )
    assert truncated_names == [[name] for name in texts] and sorted(
        concatenated_names
    ) == sorted(texts)
    assert set(retitled_names) <= {"unknown"}


@pytest.mark.parametrize(
    "notice",
    [PASSAGES["MIT"].replace("merge, ", ""), "Released under the MIT License."],
)
def test_scans_one_megabyte_of_notices_within_time_limit(spark, notice):
    copies = 2**20 // len(notice)
    text = "".join(f"Copyright {n}. {notice}\n" for n in range(copies))
    start_time = time.perf_counter()
    assert collect_license_names(spark, [text]) == [["MIT"] * copies]
    assert time.perf_counter() - start_time < 30


def test_detects_each_standard_template_inside_a_code_comment(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)}\n{textwrap.indent(textwrap.fill(text.upper(), 60), ' * ')}\n{generate_text(n, 300)}",
        )
        for n, (_, text) in enumerate(standard_templates())
    ]
    actual = (
        licenses.scan_licenses(make_corpus(spark, rows)).orderBy("doc_id").collect()
    )
    assert [[notice[:2] for notice in row.licenses] for row in actual] == [
        [(n, 1.0)] for n, _ in standard_templates()
    ]


def test_detects_notices_mid_sentence_but_prefix_alone_identifies_no_license(spark):
    # These notices are synthetic.
    expected = {
        "Copyright 2020 Acme Inc, all rights reserved.": [
            ("LicenseRef-Proprietary", 1.0)
        ],
        "Foo is a small parser released under the MIT License.": [("MIT", 1.0)],
        "Foo is available under the Apache License, Version 2.0 and runs anywhere.": [
            ("Apache-2.0", 1.0)
        ],
        "The seal was released under the pier at dawn.": [],
        "We note that this work is licensed under the terms that Acme sets.": [
            ("unknown", 1.0)
        ],
    }
    for name, text in standard_templates():
        expected[f"{'so ' * 60}{text.rstrip('.')}{' on' * 60}"] = [(name, 1.0)]
    rows = licenses.scan_licenses(make_corpus(spark, enumerate(expected))).collect()
    assert sum(len(row.licenses) for row in rows) == sum(map(len, expected.values()))
    assert {
        row.text: [notice[:2] for notice in row.licenses] for row in rows
    } == expected


def test_detects_edited_and_multiple_notices_among_edge_case_rows(spark):
    text = (
        PASSAGES["BSD-3-Clause"].replace("the copyright holder", "Acme")
        + " Released under the MIT licence."
    )
    rows = licenses.scan_licenses(
        with_conflicting_columns(
            make_corpus(spark, [(0, text), *make_edge_case_rows()])
        )
    ).collect()
    assert len(rows) == 1 + len(make_edge_case_rows())
    assert [notice.license for row in rows for notice in row.licenses] == [
        "BSD-3-Clause",
        "MIT",
    ]
    assert licenses.scan_licenses(make_corpus(spark, [])).collect() == []
    assert (
        licenses.scan_licenses(make_corpus(spark, [(0, text)]), []).first().licenses
        == []
    )
