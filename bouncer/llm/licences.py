"""Finding licence notices in text with a trained paragraph classifier.

Paragraphs (lines) are read in overlapping windows of words, so a notice counts
wherever in a line it stands. Windows become sparse counts of word pairs; a
multinomial logistic regression tells the licence families and ``unknown``
apart. It is trained on the notices below against sentences that name a licence
without granting it and against all paragraphs of the corpus itself. How sure it
must be is calibrated on all of them, too. A prediction counts only if
the window also holds a notice of the predicted family almost word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.llm.text import table

UNKNOWN = "unknown"
# Share of the corpus paragraphs that may be taken for a licence before the template comparison.
FALSE_ALARMS = 0.001
# Share of a notice's word pairs that a window must hold. Any other word in a licence's short name costs more than that.
LEAST_OVERLAP = 0.85
# Long notices are compared in pieces. Every piece lies within one of the windows.
PIECE_WORDS, WINDOW_WORDS, STEP_WORDS = 16, 40, 24

# Creative Commons licences: short and long name, each in several versions.
CREATIVE_COMMONS = {
    "CC-BY": ("BY", "Attribution"),
    "CC-BY-SA": ("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC": ("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": ("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA": ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
# Names of each licence family as notices write them.
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License version 2", "GNU General Public License v3.0", "GNU General Public License", "GNU GPL v3", "GNU GPL v2", "GPLv3", "GPLv2"],
    "LGPL": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License version 2.1", "GNU Lesser General Public License", "GNU LGPL v3", "LGPLv3"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPLv3"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD License"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License 1.1", "MPL 2.0"],
    "EPL": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License 1.0", "EPL 2.0"],
    "CC0": ["CC0 1.0", "Creative Commons Zero 1.0"],
} | {
    family: [name for v in ("4.0", "3.0", "2.5", "2.0") for name in (f"CC {short} {v}", f"Creative Commons {long} {v}")]
    for family, (short, long) in CREATIVE_COMMONS.items()
}
# How a notice grants its licence.
PHRASES = [
    "licensed under {}", "licensed under the {}", "licensed under a {}", "released under {}", "released under the {}", "distributed under the {}",
    "published under {}", "available under {}", "available under the {}", "under the terms of the {}",
]
# How a sentence names a licence without granting it.
MENTIONS = [
    "is not licensed under {}", "is not licensed under the {}", "are not released under the {}", "was not distributed under the {}", "not available under the {}",
    "is no longer licensed under the {}", "no longer available under {}", "cannot be released under {}", "isn't licensed under the {}", "never released under the {}",
    "not published under {}", "not under the terms of the {}", "Unlike the {}, this one", "compared with the {}", "What does the {} say?",
]
# The notices that licences give to be put into files. Those of the GNU licences differ in the name alone, which the phrases above cover.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
}
# Sentences that speak of licences without granting one.
NOT_NOTICES = [
    "You need a driving license to rent a car.",
    "The license was revoked by the city council last year.",
    "Please read the license agreement before you install the software.",
    "Which license should I choose for my project?",
    "The company sells a license for each user and year.",
    "The restaurant lost its license to serve alcohol.",
]


def templates() -> dict[str, list[str]]:
    """All notices of each family, long ones in pieces. Pieces that several families share tell none."""
    found = {family: [phrase.format(name) for name in names for phrase in PHRASES] for family, names in NAMES.items()}
    pieces = []
    for family, notices in NOTICES.items():
        for words in map(str.split, notices):
            size = -(-len(words) // -(-len(words) // PIECE_WORDS))
            pieces += [(family, " ".join(words[i : i + size])) for i in range(0, len(words), size)]
    texts = Counter(text for _, text in pieces)
    for family, text in pieces:
        if texts[text] == 1:
            found[family].append(text)
    return found


def _examples() -> list[tuple[str, str]]:
    """(family, text) of all that the classifier is told."""
    mentions = [phrase.format(name) for names in NAMES.values() for name in names for phrase in MENTIONS]
    return [(UNKNOWN, t) for t in NOT_NOTICES + mentions] + [(family, t) for family, notices in templates().items() for t in notices]


def word_list(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"\W+"), lambda w: w != "")


def windows(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and words of every window of every line; NULL text has none."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    lines = lines.select("doc_id", "paragraph", word_list(F.col("line")).alias("line"))
    last = F.greatest(F.size("line") - WINDOW_WORDS + STEP_WORDS - 1, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last, F.lit(STEP_WORDS))).alias("start")
    return lines.select("doc_id", "paragraph", "line", starts).select("doc_id", "paragraph", F.slice("line", F.col("start") + 1, WINDOW_WORDS).alias("words"))


@dataclass(frozen=True)
class LicenceModel:
    """Word pairs as features, the classifier, its labels in order, and the least probability of a finding."""

    features: PipelineModel
    classifier: LogisticRegressionModel
    labels: list[str]
    least: float

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with a column words) with their word pairs, the likeliest licence family and its probability."""
        scored = self.classifier.transform(self.features.transform(rows)).withColumn("chances", vector_to_array("probability"))
        families = F.transform(
            F.slice("chances", 2, len(self.labels) - 1), lambda p, i: F.struct(p.alias("p"), F.get(F.lit(self.labels[1:]), i).alias("licence"))
        )
        return scored.withColumn("best", F.array_max(families)).select(
            *rows.columns, "pairs", F.col("best.licence").alias("licence"), F.col("best.p").alias("probability")
        )


def _named_licence() -> str:
    """A pattern for text that names a known licence or begins one of the notices above."""
    texts = [name for names in NAMES.values() for name in names]
    texts += [" ".join(t.split()[:5]) for notices in NOTICES.values() for t in notices]
    return r"(?i)\b(?:" + "|".join(r"\W+".join(re.findall(r"\w+", text)) for text in texts) + ")"


def described_paragraphs(docs: DataFrame, features: PipelineModel) -> DataFrame:
    """features, and how many distinct lines of ``docs`` have them, of all lines that name no known licence.

    Most lines hold few of the known word pairs, so this is much smaller than the lines, and as good to train on."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where("length(text) > 0")
    lines = lines.where(~F.col("text").rlike(_named_licence())).select(F.xxhash64("text").alias("line"), word_list(F.col("text")).alias("words"))
    return features.transform(lines).groupBy("features").agg(F.count_distinct("line").alias("paragraphs"))


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Trains and calibrates on the sentences above and on all paragraphs of ``docs``; no table is too small for that.

    The paragraphs weigh no more than the sentences do together, so that licences stay as likely in a large corpus."""
    spark = docs.sparkSession
    labels, examples = [UNKNOWN, *NAMES], _examples()
    told = spark.createDataFrame([(float(labels.index(f)), t) for f, t in examples], "label double, text string")
    told = told.select("label", word_list(F.col("text")).alias("words"))
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    seen = pairs.transform(told).select(F.explode("pairs").alias("pair")).distinct()
    vocabulary = sorted(r.pair for r in seen.collect())  # only of the sentences above
    count = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    features = PipelineModel([pairs, count])

    corpus = described_paragraphs(docs, features).checkpoint()
    total = corpus.agg(F.sum("paragraphs")).first()[0] or 0
    weight = F.col("paragraphs") * min(1.0, len(examples) / max(total, 1))
    rows = features.transform(told).select("label", "features", F.lit(1.0).alias("weight"))
    rows = rows.unionByName(corpus.select(F.lit(0.0).alias("label"), "features", weight.alias("weight")))
    regression = LogisticRegression(maxIter=60, regParam=1e-4, family="multinomial", weightCol="weight")
    classifier = regression.fit(rows)
    classifier.setRawPredictionCol("").setPredictionCol("")
    return LicenceModel(features, classifier, labels, _least_probability(classifier, corpus, int(FALSE_ALARMS * total)))


def _least_probability(classifier: LogisticRegressionModel, corpus: DataFrame, alarms: int) -> float:
    """The probability, in steps of a ten-thousandth, that about ``alarms`` paragraphs of the corpus exceed; 0.5 at least."""
    chances = vector_to_array("probability")
    best = F.array_max(F.slice(chances, 2, classifier.numClasses - 1))
    steps = classifier.transform(corpus).select(F.floor(10_000 * best).alias("step"), "paragraphs").where("step >= 5000")
    for row in steps.groupBy("step").agg(F.sum("paragraphs").alias("n")).orderBy(F.desc("step")).collect():  # 5,001 rows at most
        alarms -= row.n
        if alarms < 0:
            return row.step / 10_000
    return 0.5


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, paragraph, licence, probability and overlap of every licence that a paragraph grants.

    ``overlap`` is the share of the closest notice's word pairs that the
    paragraph holds. Documents without notices, empty ones and those with NULL
    text give no rows. Rows that share a doc_id count as one document.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(f, t) for f, notices in templates().items() for t in notices], "licence string, text string")
    notices = model.features.transform(notices.withColumn("words", word_list(F.col("text"))))
    notices = notices.groupBy("licence").agg(F.collect_set(F.array_distinct("pairs")).alias("notices"))
    found = model.classify(windows(docs)).where(F.col("probability") >= model.least)
    held = F.transform("notices", lambda n: F.size(F.array_intersect(n, "pairs")) / F.size(n))
    return (
        found.join(F.broadcast(notices), "licence")  # a row for each family
        .withColumn("overlap", F.array_max(held))
        .where(F.col("overlap") >= LEAST_OVERLAP)
        .groupBy("doc_id", "paragraph", "licence")
        .agg(F.max("probability").alias("probability"), F.max("overlap").alias("overlap"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = table(spark, folder, "documents")
    return find_licences(docs, fit_licences(docs))
