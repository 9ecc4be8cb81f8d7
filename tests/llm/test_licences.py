"""Licences found by sentence rules."""

from __future__ import annotations

import os
import textwrap

import pytest

from cartwheel.llm.licences import licences
from tests.helpers import data_dir

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAME = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
HEADERS = {
    "Apache-2.0": """Copyright 2020 Some Owner

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + NAME.replace("the copyright holder", "Some Company Inc."),
}


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS licence", "2 AS sentences")
    return {(r.doc_id, r.licence) for r in licences(rows).collect()}


def test_rules(spark):
    texts = [None, "", "We talk about the MIT License here.", "Some words. Released under the MIT License.\nMore words", BSD, BSD + NAME, BSD + NAME + "\n\n" + BSD,
             "Licensed under CC BY-NC 4.0.\n" * 3000, "a\nLICENSED under the Apache License, Version 2.0.\nReleased under the MIT License. b",
             "Redistribution and use in source and binary forms, with or without modification, are permitted."]
    assert found(spark, texts) == {(3, "MIT"), (4, "BSD-2-Clause"), (5, "BSD-3-Clause"), (6, "BSD-2-Clause"), (6, "BSD-3-Clause"), (7, "CC-BY-NC-4.0"), (8, "Apache-2.0"), (8, "MIT")}
    assert found(spark, []) == set()


def test_every_notice_in_the_documents_is_found(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    notices = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    want = {(r.doc_id, name) for r in docs.collect() for line, name in notices.items() if line in (r.text or "")}
    assert {(r.doc_id, r.licence) for r in licences(docs).collect()} == want != set()


@pytest.mark.parametrize("first,mark,last", [("", "", ""), ("/*\n", " * ", " */\n"), ("/**\n", "", "*/\n"), ("", "// ", ""), ("", "# ", "")])
def test_standard_headers_plain_and_in_comments(spark, first, mark, last):
    layouts = [lambda t: t, lambda t: "\n\n".join(textwrap.fill(p, 40) for p in t.split("\n\n")) + "\n"]
    texts = [first + "".join((mark + line).rstrip() + "\n" for line in layout(t).splitlines()) + last + "import os\n" for layout in layouts for t in HEADERS.values()]
    assert found(spark, texts) == set(enumerate([*HEADERS] * 2))


def test_stars_outside_comments_still_mark_lists(spark):
    assert found(spark, ["int x;\n/* a comment */\nReleased under the MIT License\n* see below", "**/*.js\nReleased under the MIT License\n* see below"]) == {(0, "MIT"), (1, "MIT")}
