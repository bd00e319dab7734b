import re
import textwrap
from pathlib import Path

import pytest

from reelrank.llm import queries
from reelrank.llm.license_texts import (
    LONG_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED_ID,
    iter_license_texts,
)
from reelrank.llm.licenses import (
    known_licenses,
    license_digests,
    read_license_files,
    detect_licenses,
)
from reelrank.sources.tables import create_local_df
from tests.compare import get_executed_plan
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def get_license_text(spdx_id: str) -> str:
    return next(
        text
        for name, text in iter_license_texts()
        if name == spdx_id and len(text) > 400
    )


def test_matches_reformatted_but_not_reworded_licenses(spark):
    # The copyright holders are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = textwrap.indent(
        textwrap.fill(mit, 31, break_long_words=False), " * "
    ).replace("\n", "\r\n")
    bulleted = re.sub(r"(?m)^\d\.", "\n  -", bsd).replace("HOLDER OR", "OWNER OR")
    header = textwrap.indent(
        re.sub(r"(http\S+)", r"\n  \1\n", get_license_text("Apache-2.0")),
        "# ",
        lambda line: True,
    )
    cases = [
        (f"code\n{header}\ncode", "Apache-2.0", "paragraph"),
        (f"The MIT Licence\n\nCopyright (c) 2020 Made Up Ltd\n{mit}", "MIT", "text"),
        (
            f"/* © Nobody\r\n{commented.upper().replace('SUBLICENSE', 'sub-licence')} */",
            "MIT",
            "text",
        ),
        (
            f"Copyright 1999 Nobody.\nAll rights reserved.\n{bulleted.replace(' and ', ' & ')}",
            "BSD-3-Clause",
            "text",
        ),
        (
            f"{generate_prose(1, 9000)}\n{mit}\n{generate_prose(2, 20)}",
            "MIT",
            "paragraph",
        ),
        (
            "code\n// SPDX-License-Identifier: GPL-2.0-only\ncode\nAll rights reserved",
            "GPL-2.0",
            "line",
        ),
        (
            "Copyright © 2001 Nobody. All Rights Reserved.",
            ALL_RIGHTS_RESERVED_ID,
            "text",
        ),
        (mit.replace("without restriction", "with restriction"), None, None),
        ("It is not released under the MIT License.", None, None),
    ]
    rows = with_edge_case_rows(text for text, _, _ in cases)
    detected_df = detect_licenses(documents(spark, rows))
    expected_by_text = {text: detection for text, *detection in cases}
    expected = [
        (doc_id, *expected_by_text.get(text, (None, None))) for doc_id, text in rows
    ]
    actual = map(tuple, detected_df.select("doc_id", "license", "scope").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(detected_df))


def test_known_licenses_have_unique_digests(spark):
    assert (
        license_digests(known_licenses(spark)).filter("size(licenses) > 1").count() == 0
    )


def test_custom_catalogue_handles_edge_case_rows_and_empty_input(spark):
    entries = [
        ("B", "Use it freely."),
        ("A", "USE IT, FREELY"),
        ("A", None),
        ("C", " !"),
        (None, "other"),
    ]
    catalogue = create_local_df(spark, entries, "license string, text string")
    detected_df = detect_licenses(
        documents(spark, [(1, "use\nit freely"), (2, ""), (3, "other")]), catalogue
    )
    actual = detected_df.select("doc_id", "licenses", "license").collect()
    assert sorted(actual) == [(1, ["A", "B"], "A"), (2, [], None), (3, [], None)]
    assert detect_licenses(documents(spark, []), catalogue).count() == 0


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system keeps no copies of the long licences",
)
def test_long_licenses_match_with_and_without_appendix(spark):
    cases = []
    for name in dict(LONG_TEXT_DIGESTS):
        text = (SYSTEM_LICENSES_DIR / re.sub(r"(GPL-\d)\.0", r"\1", name)).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(terms.replace("License", "Licence").upper(), "# ")
        cases += [
            (text, name),
            (commented, name),
            (text.replace(" not ", " ", 1), None),
        ]
    actual = (
        detect_licenses(documents(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license if row.scope == "text" else None for row in actual] == [
        name for _, name in cases
    ]
    assert {(row.license, row.digest) for row in actual if row.scope == "text"} == set(
        LONG_TEXT_DIGESTS
    )


def test_license_files_extend_catalogue(spark, tmp_path):
    # Both licenses are fictional.
    (tmp_path / "Tea-1.0+.txt").write_text("Use it freely,\n\nbut make us some tea.\n")
    (tmp_path / "House Rules").write_text("Ask first.")
    catalogue = known_licenses(spark).union(read_license_files(spark, str(tmp_path)))
    docs = documents(
        spark,
        enumerate(
            [
                "USE IT FREELY - but make us some tea",
                "ask first",
                get_license_text("MIT"),
                "Ask.",
            ]
        ),
    )
    actual = detect_licenses(docs, catalogue).orderBy("doc_id").collect()
    assert [row.license for row in actual] == ["Tea-1.0+", "House Rules", "MIT", None]
