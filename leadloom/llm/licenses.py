"""Detect license notices in documents using MinHash retrieval and exact verification.

Each text is split into overlapping windows of word shingles, and each template into *anchors* short enough
to fit entirely in one window at any offset. A window that shares a MinHash band with an anchor is a
candidate for that template. The candidate is accepted if the passage around the window contains enough
of the template's shingles, compared as text. Case, punctuation and line breaks are ignored.
Related licenses share most of their wording, so a passage is attributed only to its best matches.

A notice is a small part of its window, so their Jaccard similarity is low. Single-row bands are the
cheapest way to detect such low similarity, and the number of bands is derived from the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr, struct

from leadloom.llm.expressions import (
    TEXT_SQL,
    collection_literal,
    create_literal_df,
    indices,
    let,
    extract_matches,
)

# Phrases that declare widely used licenses, labeled with SPDX identifiers where available.
_GNU_HEADER = "GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
_SPDX_IDS = (
    "0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD BSL-1.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL GPL-2.0 GPL-3.0 "
    "ISC LGPL MIT MPL-1.1 MPL-2.0 ODbL-1.0 OFL-1.1 Unlicense Zlib"
).split()
_LICENSE_ALIASES = {
    "AGPLv3": "AGPL-3.0",
    "GPLv2": "GPL-2.0",
    "GPLv3": "GPL-3.0",
    "LGPLv2": "LGPL",
    "LGPLv3": "LGPL",
}
_DECLARATIONS = (
    "License: {}",
    "licensed under {}",
    "released under {}",
    "under the {}",
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_cc_templates() -> Iterator[tuple[str, str]]:
    for kind, version in product(_CC_KINDS, _CC_VERSIONS):
        terms = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        terms = (
            terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        )
        for notice in (f"CC {kind} {version}", f"Creative Commons {terms} {version}"):
            yield f"CC-{kind}-{version}", notice


TEMPLATES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    *_generate_cc_templates(),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("GFDL", "GNU Free Documentation License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("LGPL", "GNU Lesser General Public License"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (name, f"{field}: {name}")
        for name, field in product(_SPDX_IDS, ("SPDX-License-Identifier", "License"))
    ),
    *(
        (_LICENSE_ALIASES[alias], phrase.format(alias))
        for alias, phrase in product(_LICENSE_ALIASES, _DECLARATIONS)
    ),
)

# The colon of a license field counts as a word, so that `License: MIT` forms a full shingle.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|:(?<=license:)"
_SHINGLE_WORDS = 3
_WINDOW_SIZE = 12
_ANCHOR_SIZE = 3
_STRIDE = _WINDOW_SIZE - _ANCHOR_SIZE + 1
# Total template length is capped because the band keys of all templates are broadcast.
_MAX_TEMPLATE_CHARACTERS = 200_000


def compute_num_bands(num_shingles: int, min_containment: float, recall: float) -> int:
    """Return the number of bands needed to retrieve a template of `num_shingles` with probability at least `recall`.

    In a copy with substituted words, at least one anchor's containment is no lower than the overall containment.
    """
    anchor_size = min(num_shingles, _ANCHOR_SIZE)
    min_overlap = max(
        1,
        math.ceil(
            min_containment * num_shingles / math.ceil(num_shingles / _ANCHOR_SIZE)
            - 1e-9
        ),
    )
    similarity = min_overlap / (_WINDOW_SIZE + anchor_size - min_overlap)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def find_license_notices(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return one row per `doc_id` and detected `license`. `templates` contains (name, text) pairs.

    `containment` is the fraction of the template's distinct shingles found in the best passage.
    `start_word` and `end_word` (exclusive) bound those shingles, where a word is an alphanumeric run or
    the colon in `License:`. Ties go to the earliest passage. A passage is dropped if it overlaps one with
    higher containment in the same text; if containment is equal, both are kept. Null or empty texts
    produce no rows. Rows with the same id, including null, are aggregated together.
    """
    if not (0 < min_containment <= 1 and 0 < recall < 1):
        raise ValueError("min_containment must be in (0, 1] and recall in (0, 1)")
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {_MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    rows = [
        {"template": template_id, "text": text}
        for template_id, (_, text) in enumerate(templates)
    ]
    templates_df = _tokenize(
        create_literal_df(documents.sparkSession, rows, "template int, text string"),
        "template",
    )
    template_shingles = [
        row[1]
        for row in sorted(
            templates_df.selectExpr("template", _shingles_sql("words")).collect()
        )
    ]
    if not template_shingles or not all(template_shingles):
        raise ValueError(
            f"Give one or more templates of at least {_SHINGLE_WORDS} words each"
        )
    num_bands = max(
        compute_num_bands(len(shingles), min_containment, recall)
        for shingles in template_shingles
    )

    # The passage extends as far around the window as the template does around its anchor.
    anchors = _compute_band_keys(
        templates_df, _ANCHOR_SIZE, _ANCHOR_SIZE, num_bands
    ).selectExpr(
        "band_key",
        "template",
        "start AS lead",
        f"size(words) + {_WINDOW_SIZE} AS reach",
    )
    passages = (
        _compute_band_keys(
            _tokenize(documents, "doc_id", "xxhash64(text) AS text_hash"),
            _WINDOW_SIZE,
            _STRIDE,
            num_bands,
        )
        .join(broadcast(anchors), "band_key")
        .withColumn("start", expr("greatest(start - lead, 0)"))
        .withColumn("passage", expr("concat_ws(' ', slice(words, start + 1, reach))"))
        .select("doc_id", "text_hash", "template", "start", "passage")
        .distinct()
    )
    template_lookup = [
        {"license": name, "shingles": sorted(set(shingles))}
        for (name, _), shingles in zip(templates, template_shingles)
    ]
    match_sql = let(
        "struct(own.license AS license, size(array_compact(held)) / size(held) AS containment,"
        f" start + array_min(held) AS start_word, start + array_max(held) + {_SHINGLE_WORDS} AS end_word)",
        own=f"{collection_literal(template_lookup, 'array<struct<license string, shingles array<string>>>')}[template]",
        words="split(passage, ' ')",
        seen=_shingles_sql("words"),
        held="transform(own.shingles, shingle -> int(nullif(array_position(seen, shingle), 0)) - 1)",
    )
    notices = passages.selectExpr("doc_id", "text_hash", f"inline(array({match_sql}))")
    max_passage_words = max(map(len, template_shingles)) + _SHINGLE_WORDS + _WINDOW_SIZE
    return (
        _drop_overlapping_notices(
            notices.where(col("containment") >= min_containment), max_passage_words
        )
        .groupBy("doc_id", "license")
        .agg(expr("min(struct(-containment AS lack, start_word, end_word)) AS best"))
        .selectExpr(
            "doc_id",
            "license",
            "-best.lack AS containment",
            "best.start_word",
            "best.end_word",
        )
    )


def _drop_overlapping_notices(notices: DataFrame, max_passage_words: int) -> DataFrame:
    """Drop notices that overlap a higher-containment one in the same or an adjacent bin of `max_passage_words`."""
    overlaps_sql = "other.start_word < one.end_word AND one.start_word < other.end_word"
    supersedes_sql = f"other.containment > one.containment AND {overlaps_sql}"
    return (
        notices.withColumn("side", expr("explode(array(-1, 0, 1))"))
        .groupBy(
            "doc_id", "text_hash", expr(f"start_word DIV {max_passage_words} + side")
        )
        .agg(
            collect_set(
                struct("license", "containment", "start_word", "end_word", "side")
            ).alias("found")
        )
        .selectExpr(
            "doc_id",
            f"inline(filter(found, one -> one.side = 0 AND NOT exists(found, other -> {supersedes_sql})))",
        )
    )


def _shingles_sql(words: str) -> str:
    starts = indices(f"size({words}) - {_SHINGLE_WORDS - 1}")
    return f"transform({starts}, place -> concat_ws(' ', slice({words}, place + 1, {_SHINGLE_WORDS})))"


def _tokenize(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `words` of each text and the `hashes` of its shingles."""
    shingle_sql = ", ".join(
        f"words[place + {offset}]" for offset in range(_SHINGLE_WORDS)
    )
    hashes_sql = f"transform({indices(f'size(words) - {_SHINGLE_WORDS - 1}')}, place -> xxhash64({shingle_sql}))"
    struct_sql = let(
        f"struct(words AS words, {hashes_sql} AS hashes)",
        words=extract_matches(f"lower({TEXT_SQL})", _TOKEN_PATTERN),
    )
    return df.selectExpr(*keys, f"inline(array({struct_sql}))")


def _compute_band_keys(
    tokenized: DataFrame, width: int, stride: int, num_bands: int
) -> DataFrame:
    """Return one row per window and band, with the window's `start` and its MinHash as `band_key`.

    Exploded rows and plain columns keep this in Spark's codegen, whereas higher-order array functions
    would be interpreted. The rows stream into a broadcast join and are never materialized.
    """
    shingle_cols = {
        f"shingle_{i}": expr(f"hashes[least(start + {i}, size(hashes) - 1)]")
        for i in range(width)
    }
    salts = ", ".join(f"xxhash64({band})" for band in range(num_bands))
    return (
        tokenized.where("size(hashes) > 0")
        .withColumn("start", expr(f"explode(sequence(0, size(hashes) - 1, {stride}))"))
        .withColumns(shingle_cols)
        .withColumn("salt", expr(f"explode(array({salts}))"))
        .withColumn(
            "band_key",
            expr(
                f"least({', '.join(f'xxhash64({name} ^ salt)' for name in shingle_cols)})"
            ),
        )
    )
