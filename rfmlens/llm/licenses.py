"""Finds the licence of every file in a tree, from its own notices or from the folders above it.

Everything here is made of Spark's own column functions and joins. Lines that speak of a licence are
compared with the notices of known licences by the cosine of their TF-IDF weights, and whole files
with the full texts in `license_texts`. A licence file, known by its name or by holding a full text,
covers its folder and everything below, up to the next one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import cache
from importlib.resources import files as package_files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize

#: Stands for works that nobody may use without asking.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Notices by which works name their licence, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software under the MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (RESERVED, "All rights reserved."),
)
#: Licences whose text is nearly that of another: identifier, the other, and what only its title says.
RELATIVES = (
    ("AGPL-3.0-only", "GPL-3.0-only", r"affero\s+general\s+public\s+license"),
    ("GPL-1.0-only", "GPL-2.0-only", r"general\s+public\s+license\s+version\s+1"),
    ("LGPL-2.0-only", "LGPL-2.1-only", r"library\s+general\s+public\s+license"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", r"attribution\s+4\.0"),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", r"attribution-noncommercial\s+4\.0"),
    ("CC-BY-ND-4.0", "CC-BY-SA-4.0", r"attribution-noderivatives\s+4\.0"),
    ("CC-BY-NC-SA-4.0", "CC-BY-SA-4.0", r"attribution-noncommercial-sharealike\s+4\.0"),
    ("CC-BY-NC-ND-4.0", "CC-BY-SA-4.0", r"attribution-noncommercial-noderivatives\s+4\.0"),
)
_TITLE_CHARS = 500
_SPEAKS_OF_LICENCE = (
    r"(?i)licen[cs]e|permission\s+is\s+hereby\s+granted|all\s+rights\s+reserved|redistribution\s+and\s+use|permission\s+to\s+use,\s+copy"
)
_KINDS = r"(?:apache|bsd|by|cc|gpl|lesser|lgpl|lib|mit|mpl|nc|sa|v?\d+)\d*"
#: File names such as LICENSE, COPYING.LESSER, LICENSE-APACHE-2.0 and mit-license.txt, but not license.py.
_LICENSE_FILE = rf"(?i)(?:^|/)(?:{_KINDS}[-_.])*(?:licen[cs]e|copying|copyright)(?:[-_.]{_KINDS})*(?:\.(?:txt|md|rst|html?))?$"
_TERMS = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Full texts of known licences, by SPDX identifier."""
    texts = package_files(__package__).joinpath("license_texts").iterdir()
    return tuple(sorted((t.name.removesuffix(".txt"), t.read_text(encoding="utf-8")) for t in texts if t.name.endswith(".txt")))


def _most_similar(texts: DataFrame, key: list[str], known: Sequence[tuple[str, str]], similarity: float) -> DataFrame:
    """The known text that is most like each `line`, by the cosine of their TF-IDF weights: (*key, license, score).

    Rows below the similarity are left out. Equal scores go to the first licence by name.
    """
    counts = [Counter(re.findall(_TERMS, text.lower())) for _, text in known]
    spread = Counter(term for c in counts for term in c)
    rarity = {term: math.log((1 + len(known)) / (1 + n)) + 1 for term, n in spread.items()}
    lengths = [math.sqrt(sum((n * rarity[term]) ** 2 for term, n in c.items())) for c in counts]
    rows = [(term, idf, [c[term] * idf / length for c, length in zip(counts, lengths, strict=True)]) for term, idf in rarity.items()]
    weights = F.broadcast(texts.sparkSession.createDataFrame(rows, "term string, idf double, known array<double>"))

    terms = F.explode(F.regexp_extract_all(F.lower("line"), F.lit(_TERMS), F.lit(0)))
    counted = texts.select(*key, terms.alias("term")).groupBy(*key, "term").agg(F.count("*").alias("n"))
    value = F.col("n") * F.coalesce("idf", F.lit(1.0))
    products = [F.sum(value * F.coalesce(F.col("known")[i], F.lit(0.0))).alias(f"product_{i}") for i in range(len(known))]
    summed = counted.join(weights, "term", "left").groupBy(*key).agg(F.sqrt(F.sum(value * value)).alias("length"), *products)
    scores = [F.struct((-F.col(f"product_{i}") / F.col("length")).alias("negative"), F.lit(name).alias("license")) for i, (name, _) in enumerate(known)]
    best = summed.select(*key, F.array_min(F.array(*scores)).alias("best")).where(-F.col("best.negative") >= similarity)
    return best.select(*key, "best.license", (-F.col("best.negative")).alias("score"))


def match_notices(lines: DataFrame, similarity: float = 0.7) -> DataFrame:
    """The most similar known notice of each distinct `line`: (line, license, score)."""
    return _most_similar(lines, ["line"], NOTICES, similarity)


def match_texts(files: DataFrame, key: list[str], similarity: float = 0.9) -> DataFrame:
    """The licence whose full text each `text` holds and little else: (*key, license, score)."""
    title = F.lower(F.substring("text", 1, _TITLE_CHARS))
    named = F.array_compact(F.array(*(F.when(title.rlike(words), F.lit(name)) for name, _, words in RELATIVES)))
    found = _most_similar(files.select(*key, named.alias("named"), F.col("text").alias("line")), [*key, "named"], license_texts(), similarity)
    relatives = [F.when((F.col("license") == other) & F.array_contains("named", name), F.lit(name)) for name, other, _ in RELATIVES]
    return found.select(*key, F.coalesce(*relatives, "license").alias("license"), "score")


def find_licenses(files: DataFrame, similarity: float = 0.7, text_similarity: float = 0.9) -> DataFrame:
    """The licence of every file: `path`, `license`, `score`, `licensed_by`.

    Reads `path` (folders separated by `/`) and the whole `text`. A file that is the full text of a
    licence has that one, and otherwise its best notice decides; `licensed_by` is then its own path.
    "All rights reserved" counts only where no other line speaks of a licence, since it also stands
    above many notices that grant one. A file without a licence of its own has that of the nearest
    folder above it with a licence file, and `licensed_by` is that folder. A licence file is known
    by its name or full text; a short file that holds little but a notice is none. `license` is
    null where neither exists, and for a null path only the file's own licence counts. Repeated
    paths count as one file each.
    """
    line = F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(_SPEAKS_OF_LICENCE)))
    keyed = files.select("path", "text", F.xxhash64("path", "text").alias("file_key"))
    spoken = materialize(keyed.select("file_key", "path", line.alias("line")))
    matched = materialize(match_notices(spoken.select("line").distinct(), similarity))
    rank = F.when(F.col("license") == RESERVED, 0).otherwise(1)
    notices = spoken.join(matched, "line", "left").select("file_key", "path", F.struct(rank.alias("rank"), "score", "license").alias("own"))
    is_named = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    whole = match_texts(keyed.where(is_named | F.col("text").rlike(_SPEAKS_OF_LICENCE)), ["file_key", "path"], text_similarity)
    whole = whole.select("file_key", "path", F.struct(F.lit(2).alias("rank"), "score", "license").alias("own"))
    own = notices.unionByName(whole).groupBy("file_key", "path").agg(F.max("own").alias("own"))
    own = materialize(own.where("own.license is not null"))
    parent = F.regexp_extract("path", "(?s)^(.*)/[^/]*$", 1)
    folders = own.where(F.col("path").isNotNull() & (is_named | (F.col("own.rank") == 2))).groupBy(parent.alias("folder")).agg(F.max("own").alias("folder_license"))
    steps = F.expr("transform(sequence(0, size(split(place, '/')) - 1), i -> array_join(slice(split(place, '/'), 1, i), '/'))")
    above = files.select("path").where("path is not null").select(F.regexp_replace("path", "[^/]*$", "").alias("place")).distinct()
    above = above.select("place", F.explode(steps).alias("folder")).join(folders, "folder")
    nearest = above.groupBy("place").agg(F.max_by(F.struct("folder", "folder_license"), F.length("folder")).alias("nearest"))

    placed = keyed.select("path", "file_key", F.regexp_replace("path", "[^/]*$", "").alias("place"))
    found = placed.join(own.select("file_key", "own"), "file_key", "left").join(nearest, "place", "left")
    chosen = F.coalesce("own", "nearest.folder_license")
    return found.select(
        "path", chosen["license"].alias("license"), chosen["score"].alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.folder")).alias("licensed_by"),
    )
