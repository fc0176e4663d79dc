"""Licence notices in texts, by family.

Notices are often wrapped, so a paragraph here is a run of one, two, four or eight lines without
a blank line between them. A classifier reads every paragraph that could hold a notice: logistic
regression over hashed word pairs and single words, trained on notices of each family, on
variations of them, and on ordinary paragraphs of the corpus as the unknown class. The probability
from which a family is believed is set on held-out examples. A notice is then confirmed against
the family's template.

Most texts hold no notice. A notice has most words of a template, so at least one of any few of
its words; texts without such words are passed over.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Short notices of each licence family, as authors put them into their texts.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "bsd": ("Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "creative commons": ("Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."),
}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)


def _words(text: str):
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


# Lines that are read together.
SPANS = (1, 2, 4, 8)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Runs of lines, by the number of their first ``line`` (from 0) and their ``lines``.

    A run begins with a line that has words and ends before a blank line.
    """
    lines = F.split("text", "\n")
    starts = docs.select("doc_id", lines.alias("all"), F.posexplode_outer(lines).alias("line", "first")).filter(F.regexp_like("first", F.lit(r"[\p{L}\p{N}]")))
    ahead = F.slice("all", F.col("line") + 1, F.lit(max(SPANS)))
    blank = F.array_position(F.transform(ahead, lambda x: F.trim(F.translate(x, "\t\r", "")) == ""), True)
    whole = starts.select("doc_id", "line", F.when(blank > 0, F.slice(ahead, F.lit(1), (blank - 1).cast("int"))).otherwise(ahead).alias("block"))
    spans = F.array(*[F.lit(n) for n in SPANS])
    return (
        whole.select("doc_id", "line", "block", F.explode(F.filter(spans, lambda n: (n == 1) | (n < 2 * F.size("block")))).alias("span"))
        .select("doc_id", "line", F.least("span", F.size("block")).alias("lines"), F.array_join(F.slice(F.col("block"), F.lit(1), F.col("span")), " ").alias("paragraph"))
        # As an exploded column the words are made once, and not again for every comparison.
        .select("*", F.explode_outer(F.array(_words("paragraph"))).alias("words"))
    )


def _examples(spark: SparkSession) -> DataFrame:
    """Notices as written, and with up to a fifth of their words replaced or other words around them."""
    rng = np.random.default_rng(7)
    rows = []
    for label, family in enumerate(FAMILIES[1:], 1):
        for text in TEMPLATES[family]:
            for number in range(60):
                words = text.split()
                for at in rng.integers(0, len(words), int(rng.integers(0, 1 + len(words) // 5))):
                    words[at] = "x" + str(rng.integers(10**6))
                extra = ["y" + str(rng.integers(10**6)) for _ in range(int(rng.integers(0, 4)))] if number else []
                rows.append((" ".join(words + extra if number % 2 else extra + words), float(label)))
    return spark.createDataFrame(rows, "paragraph string, label double").withColumn("words", _words("paragraph"))


def _plain(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


# Words of notices that are frequent in any English text.
_FREQUENT = frozenset("a and any are as at by can file following in is it may not of or other out provided that the this to under use with without you".split())


def _may_hold_notice(text: Column, shapes: list[list[str]], overlap: float) -> Column:
    """True for every lower-case text with ``overlap`` of the words of a template, and few others.

    So many words of a template can't all be missing; rarer ones let fewer texts pass.
    """
    words = {w for shape in shapes for w in sorted(shape, key=lambda w: (w in _FREQUENT, -len(w), w))[: int((1 - overlap) * len(shape) + 1e-9) + 1]}
    short = sorted(w for w in words if len(w) <= 3)
    tests = [text.contains(w) for w in sorted(words) if w not in short and not any(v != w and v in w for v in words - set(short))]
    if short:
        tests.append(F.regexp_like(text, F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(short)})(?![\p{{L}}\p{{N}}])")))
    return reduce(lambda a, b: a | b, tests)


def scan_licenses(docs: DataFrame, sample: int = 20_000, precision: float = 0.99, overlap: float = 0.7) -> DataFrame:
    """One row per notice: ``doc_id``, first ``line``, number of ``lines``, ``family``, ``probability`` and ``overlap``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and blank texts have no
    notices, a notice repeated in a text is reported for each place, and repeated rows for each row
    of one id together. Of overlapping paragraphs of one family the best match counts. About
    ``sample`` texts, chosen by hash, train the unknown class; paragraphs that match a template are
    left out of it. ``overlap`` is the share of a template's words that a notice must hold.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    shapes = {family: [sorted(set(_plain(t))) for t in texts] for family, texts in TEMPLATES.items()}

    def held(family: str):
        parts = [F.size(F.array_intersect("words", F.array(*[F.lit(w) for w in t]))) / len(t) for t in shapes[family]]
        return F.greatest(*parts) if len(parts) > 1 else parts[0]

    best = F.greatest(*[held(f) for f in TEMPLATES])
    texts = max(1, docs.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, 5 * texts // sample))) == 0
    unlike = _paragraphs(docs.filter(chosen)).filter(F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0).filter(best < overlap)
    rows = unlike.select("paragraph", F.lit(0.0).alias("label"), "words").union(_examples(spark)).repartition(8).checkpoint()
    held_out = F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(5)) == 0
    model = Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="single", numFeatures=1 << 11, binary=True),
            HashingTF(inputCol="pairs", outputCol="double", numFeatures=1 << 12, binary=True),
            VectorAssembler(inputCols=["single", "double"], outputCol="raw"),
            Normalizer(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=15, regParam=1e-4, family="multinomial"),
        ]
    ).fit(rows.filter(~held_out))

    def scored(paragraphs: DataFrame) -> DataFrame:
        named = vector_to_array("probability")
        best = F.array_max(F.slice(named, 2, len(TEMPLATES)))
        return model.transform(paragraphs).withColumn("best", best).withColumn("number", F.array_position(named, F.col("best")))

    # The lowest probability above which held-out paragraphs are what they are said to be: the
    # highest one of those that are not, if few enough are.
    checks = scored(rows.filter(held_out)).select(F.floor(F.col("best") * 1000).alias("best"), (F.col("number") - 1 == F.col("label")).cast("int").alias("right"))
    checks = checks.groupBy("best").agg(F.sum("right").alias("right"), F.count("*").alias("all")).orderBy(F.desc("best")).toPandas()  # 1,001 rows at most
    enough = np.flatnonzero(checks["right"].cumsum().to_numpy() / checks["all"].cumsum().to_numpy() >= precision)
    least = max(0.2, float(checks["best"].iloc[enough[-1]]) / 1000) if len(enough) else 1.0

    family = F.element_at(F.array(*[F.lit(f) for f in FAMILIES]), F.col("number").cast("int"))
    match = F.coalesce(*[F.when(F.col("family") == f, held(f)) for f in TEMPLATES])
    every = [t for texts in shapes.values() for t in texts]
    lowered = docs.select("doc_id", "text", F.explode_outer(F.array(F.lower("text"))).alias("lowered"))  # lower-cased once
    possible = _paragraphs(lowered.filter(_may_hold_notice(F.col("lowered"), every, overlap))).filter(best >= overlap)
    notices = scored(possible).filter(F.col("best") >= least).withColumn("family", family).withColumn("overlap", match).filter(F.col("overlap") >= overlap)

    # Paragraphs that overlap show one notice; the best match, and then the shortest and first, is kept.
    order = Window.partitionBy("doc_id", "family").orderBy("line", "lines")
    reached = F.max(F.col("line") + F.col("lines")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    one = F.sum(F.coalesce(F.col("line") >= reached, F.lit(True)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    kept = F.max_by(F.struct("line", "lines", F.col("best").alias("probability"), "overlap"), F.struct("overlap", -F.col("lines"), -F.col("line"))).alias("kept")
    return notices.withColumn("notice", one).groupBy("doc_id", "family", "notice").agg(kept).select(
        "doc_id", "kept.line", "kept.lines", "family", "kept.probability", "kept.overlap"
    )
