"""Licences named or quoted in documents, by their sentences.

A text is cut into sentences, and each is put in plain form: lower case, runs of other signs as one
blank.  Sentences known from licences turn into their identifiers, all others drop out, and what
remains is matched against ordered rules: a licence is found where the identifiers of its rule stand
one after the other.  So a licence quoted in full isn't taken for a shorter one with the same clauses.
Comment marks and line ends within a sentence don't matter.

Null, empty and unlicensed texts give no rows.  A document gives one row for each licence, however
often it repeats it; repeated documents give repeated rows.  Everything runs in Spark's own expressions
on the row itself: there is no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.tables import read_table

#: Sentences in plain form, from public licence texts and customary notices, by identifier.  They end where
#: ``BREAK`` cuts, so a header with a colon or semicolon has several.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-notice-3": "this project is licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-later": "either version 3 of the license or at your option any later version",
    "gpl2-later": "either version 2 of the license or at your option any later version",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl-notice": "licensed under the gnu lesser general public license version 3",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-nd-notice": "licensed under cc by nd 4 0",
    "cc0-notice": "released under cc0 1 0",
    "unlicense-notice": "this is free and unencumbered software released into the public domain",
}
#: Each rule's licence and sentence identifiers in their order.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-notice-3"]), ("MIT", ["mit-grant", "mit-keep"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-header", "apache-use"]), ("Apache-2.0", ["apache-asf", "apache-use"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl3-terms"]), ("GPL-3.0", ["gpl-terms", "gpl3-later"]),
    ("GPL-2.0", ["gpl2-terms"]), ("GPL-2.0", ["gpl-terms", "gpl2-later"]), ("LGPL-3.0", ["lgpl-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-notice"]), ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-ND-4.0", ["cc-by-nd-notice"]), ("CC0-1.0", ["cc0-notice"]), ("Unlicense", ["unlicense-notice"]),
]
#: Words after which none of the sentences ends, so that a line break there is only a wrapped line.
INNER = (r"the|of|under|[Tt]his|Source|Code|MIT|GNU|Lesser|General|Public|Mozilla|Apache|(?:Apache|Public) License,|Free|Free Software|"
         r"License,? [Vv]ersion|either version|v\.|CC|BY|BY-\w\w")
#: Sentences end at a full stop, colon or the like before white space (but not in "v. 2.0"), at an empty line, at a list
#: number, or before "nor the names", which follows a holder's name; single line breaks end one only where the next line
#: starts with a capital letter or a list mark.  Lines may start with the comment marks # and //.
BREAK = (r"(?<=[.!?:;])(?<!\bv\.)[\s\"']+|\n[\s/#]*\n|\n(?<!\b(?:" + INNER + r")[ \t\r]{0,2}\n)(?=[\s/#]*[\p{Lu}*\-\d])"
         r"|\s(?=nor[\s/#]+the[\s/#]+names[\s/#])")


def without_stars(text: Column) -> Column:
    """The text with the stars at the line starts of its ``/* */`` comments removed; elsewhere they mark lists."""
    def part(p: Column, i: Column) -> Column:
        inside = F.substring_index(p, "*/", 1)
        return F.when(i > 0, F.concat(F.regexp_replace(inside, r"(?m)^[ \t]*\*", ""), F.lit("\n\n"), F.substr(p, F.length(inside) + 1))).otherwise(p)

    return F.when(F.contains(text, F.lit("/*")), F.array_join(F.transform(F.split(text, r"(?m)^[ \t]*/\*"), part), "\n\n")).otherwise(text)


def sentence_ids(text: Column | str, known: dict[str, str] | None = None) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    pairs = {sentence: name for name, sentence in (known or SENTENCES).items()}
    table = F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])
    # a list number such as "1." is a sentence of its own here, and drops out
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.transform(F.split(without_stars(F.coalesce(text, F.lit(""))), BREAK), lambda s: F.try_element_at(table, plain(s))), lambda x: x.isNotNull())


def licences(docs: DataFrame, known: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``doc_id``, ``licence`` and the document's ``sentences`` for every licence found."""
    rules = rules or RULES
    found = docs.select("doc_id", sentence_ids("text", known).alias("sentences")).where(F.size("sentences") > 0)
    line = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|"))
    spelled = lambda ids: F.lit("|" + "|".join(ids) + "|")
    # where one rule begins like another, the longer one holds unless the shorter also stands alone
    chosen = []
    for name, ids in rules:
        alone = line
        for _, other in rules:
            if len(other) > len(ids) and other[:len(ids)] == ids:
                alone = F.replace(alone, spelled(other), F.lit("||"))
        chosen.append(F.when(F.contains(alone, spelled(ids)), F.lit(name)))
    return found.withColumn("licence", F.explode(F.array_distinct(F.array_compact(F.array(*chosen))))).select("doc_id", "licence", "sentences")


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence named or quoted in the documents."""
    return licences(read_table(spark, folder, "documents"))
