import random
import re
from collections import Counter
from itertools import combinations, pairwise

from pulseband.llm.license_templates import common_templates
from pulseband.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
)
from tests.rows import collect_sorted


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(words):
    return Counter(pairwise(words))


def brute_force_best_match(text, templates):
    """Return the license and Dice coefficient of the highest-scoring match between any line range and any template."""
    lines = [tokenize(line) for line in text.split("\n")]
    matches = [(0, None, 0, None)]
    for start, end in combinations(range(len(lines) + 1), 2):
        span_bigrams = bigrams(sum(lines[start:end], []))
        for name, template_bigrams, required_bigrams in templates:
            overlap = (span_bigrams & template_bigrams).total()
            dice = 2 * overlap / (span_bigrams.total() + template_bigrams.total())
            if dice >= 0.75 and required_bigrams <= span_bigrams.keys():
                matches.append((-dice * overlap, name, start, dice))
    return min(matches)[1::2]


def test_pruned_scan_matches_brute_force(spark):
    rng, rows, templates = random.Random(0), [], []
    for name, text in common_templates():
        phrase_bigrams = (
            bigrams(tokenize(phrase)) for phrase in re.findall(r"\[\[(.*?)]]", text)
        )
        templates.append((name, bigrams(tokenize(text)), set().union(*phrase_bigrams)))
    for doc_id, (_, template_text) in enumerate(common_templates() * 3):
        # Deliberately corrupt the template: drop words, append others and insert random line breaks.
        words = [
            word for word in re.findall(r"\w+", template_text) if rng.random() > 0.07
        ]
        words += generate_words(doc_id, rng.randrange(1 + len(words) // 2))
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), "\n")
        prefix = generate_text(-doc_id - 0.5, 9)
        suffix = generate_text(doc_id + 0.5, 9)
        rows.append((doc_id, f"{prefix} of the\n{' '.join(words)}\nunder the {suffix}"))
    expected = [
        (doc_id, *brute_force_best_match(text, templates)) for doc_id, text in rows
    ]
    assert (
        collect_sorted(
            scan_licenses(make_documents_df(spark, rows)), "doc_id", "license", "dice"
        )
        == expected
    )
    assert 0.2 < sum(name is None for _, name, _ in expected) / len(expected) < 0.8


def test_prefers_full_text_over_short_notice_and_requires_matching_name_and_version(
    spark,
):
    longest_templates = dict(sorted(common_templates(), key=lambda pair: len(pair[1])))
    header = longest_templates["GPL-2.0"]
    cases = [
        (
            "All rights reserved.\n"
            + longest_templates["BSD-3-Clause"].replace("COPYRIGHT HOLDERS", "REGENTS"),
            "BSD-3-Clause",
        ),
        (
            "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n"
            + generate_text(1, 900),
            "CC0-1.0",
        ),
        (
            "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n"
            + generate_text(2, 900),
            "LGPL-3.0",
        ),
        (header.replace("GNU General", "GNU Library General"), "LGPL-2.0"),
        (header.replace("version 2", "version 1"), "GPL-1.0"),
        (header.replace("version 2", "version 7"), None),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted(result_df, "doc_id", "license") == list(
        enumerate(name for _, name in cases)
    )


def test_detects_all_licenses_in_one_megabyte_notices_file(spark):
    longest_templates = dict(sorted(common_templates(), key=lambda pair: len(pair[1])))
    license_names = (
        ["MIT"] * 500 + ["BSD-2-Clause", "BSD-3-Clause"] + ["MIT"] * 500 + ["ISC"]
    )
    notices = "".join(
        f"\nCopyright {generate_text(i, 3)}\n{longest_templates[name]}"
        for i, name in enumerate(license_names)
    )
    assert len(notices) > 10**6
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, [(1, notices)])), "licenses"
    ) == [(sorted(set(license_names)),)]


def test_detects_license_as_full_text_paragraph_line_or_sentence(spark):
    longest_templates = dict(sorted(common_templates(), key=lambda pair: len(pair[1])))
    filler = generate_text(0, 400)
    commented = "".join(
        f"# {line}\n" for line in longest_templates["GPL-2.0"].splitlines()
    )
    cases = [
        (
            "Copyright 2024 Nobody\n" + longest_templates["BSD-3-Clause"],
            ["BSD-3-Clause"],
        ),
        (longest_templates["BSD-2-Clause"].upper(), ["BSD-2-Clause"]),
        (f"{filler}\n{commented}#\n{filler}", ["GPL-2.0"]),
        (
            f"{filler}\nLicensed under CC BY-NC 4.0.\n{filler}\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        (f"{filler}. Released under the MIT licence. {filler}", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("A driving license is released under the table.", []),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted(result_df, "doc_id", "licenses") == list(
        enumerate(names for _, names in cases)
    )
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_detects_every_template_embedded_in_long_document(spark):
    prefix = generate_text("before", 400)
    suffix = generate_text("after", 400)
    rows, expected = [], []
    for name, template_text in common_templates():
        commented = "".join(
            f" * {line}\n" for line in template_text.splitlines() if line
        )
        for variant in (
            f"\n\n{template_text}\n\n",
            f"\n{commented}",
            f". {' '.join(template_text.split())}. ",
        ):
            expected.append((len(rows), [name], 1))
            rows.append((len(rows), prefix + variant + suffix))
    assert (
        collect_sorted(
            scan_licenses(make_documents_df(spark, rows)), "doc_id", "licenses", "dice"
        )
        == expected
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    templates = [("B", "free for all uses"), ("A", "Free, for all uses!"), ("C", "")]
    rows = make_edge_case_rows() + [(None, "free for all uses", None)] * 2
    actual = collect_sorted(
        scan_licenses(make_documents_df(spark, rows), templates),
        "doc_id",
        "license",
        "dice",
    )
    assert Counter(actual) == Counter(
        [(row[0], None, None) for row in make_edge_case_rows()] + [(None, "A", 1)] * 2
    )
    assert scan_licenses(make_documents_df(spark, []), templates).isEmpty()
