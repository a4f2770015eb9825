"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

A sparse logistic regression over words and word pairs reads every line and
tells notices from other text; a second one names the licence family of a
notice. Their word for it is taken only above a calibrated probability and if
the line holds most words of one of the family's notices, its name among them. A line that isn't confirmed so is a
notice of an unknown family if it is a notice above a second calibrated
probability. All work on documents is done by SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of each family; the first family stands for paragraphs that license nothing.
NOTICES = {
    "none": ["you need a driving licence for this car", "the license plate was lost", "copyright is a matter of law",
             "drivers licensed under the road traffic act", "he was driving under a foreign licence", "the warranty covers two years", "a fishing licence costs money", "her licence was revoked",
             "the publisher holds the copyright", "read the license before you sign", "this licence expired in may"],
    "mit": ["released under the mit license", "licensed under the mit license", "permission is hereby granted free of charge "
            "to any person obtaining a copy of this software", "spdx license identifier mit",
            "steht unter der mit lizenz", "sous licence mit", "bajo la licencia mit"],
    "apache": ["licensed under the apache license version 2.0", "released under the apache license",
               "steht unter der apache lizenz", "sous licence apache", "bajo la licencia apache",
               "spdx license identifier apache 2.0", "you may not use this file except in compliance with the license"],
    "gpl": ["this work is licensed under the gnu general public license version 3", "released under the gpl license",
            "under the terms of the gnu general public license as published by the free software foundation",
            "spdx license identifier gpl 3.0", "free software under the gplv3", "steht unter der gpl lizenz", "sous licence gpl", "bajo la licencia gpl"],
    "bsd": ["released under the bsd license", "licensed under the bsd 3 clause license", "redistribution and use in source and "
            "binary forms with or without modification are permitted", "spdx license identifier bsd 3 clause"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license", "licensed under the mozilla public license"],
    "cc-by": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4.0", "licensed under a creative commons attribution sharealike 4.0 license"],
    "cc-by-nc": ["licensed under cc by nc 4.0", "licensed under a creative commons attribution noncommercial 4.0 license"],
    "cc-by-nd": ["licensed under cc by nd 4.0", "licensed under a creative commons attribution noderivatives 4.0 license"],
    "cc-by-nc-sa": ["licensed under cc by nc sa 4.0", "licensed under a creative commons attribution noncommercial sharealike 4.0 license"],
    "cc-by-nc-nd": ["licensed under cc by nc nd 4.0", "licensed under a creative commons attribution noncommercial noderivatives 4.0 license"],
    "public-domain": ["released into the public domain", "dedicated to the public domain under cc0 1.0"],
    "all-rights-reserved": ["all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados"],
    "unknown": ["licensed under the eclipse public license version 2.0", "released under the artistic license", "released under the zlib license", "released under the license", "licensed under the terms of this license",
                "distributed under the boost software license version 1.0", "this work is licensed under the open font license version 1.1",
                "permission to use copy modify and distribute this software for any purpose is hereby granted",
                "available under the terms of the license of this package", "spdx license identifier isc"],
}
FAMILIES = list(NOTICES)
#: Words that notices of any family may have; the others name the family.
_COMMON = frozenset("a the this of is in to by under licensed released work license public version terms spdx identifier "
                    "1.0 2.0 3 3.0 4.0 steht unter der lizenz sous licence bajo la licencia free software".split())
#: Words of notices. Sampled lines without them show the classifier what ordinary text is like.
_SIGNS = (r"(?i)licen[scz]|lizen[sz]|permission|redistribution|public domain|copyright|\brights?\b|\brechte\b|\bdroits?\b|\bderechos?\b|\bgpl|spdx")
#: Documents, picked by hash, whose lines are that sample.
SAMPLED_DOCUMENTS = 500
#: Weight of a sampled line against one of ``NOTICES``, which are few.
_SAMPLE_WEIGHT = 0.02
#: Weight of all that licenses nothing against that of all notices. Lines of unknown words then count as ordinary text.
_ORDINARY_WEIGHT = 3.0
_FEATURES = 1 << 16
#: Share of a notice's words that a paragraph must hold.
_CONFIRMED = 0.7


def _described(lines: DataFrame, text: str) -> DataFrame:
    """``lines`` with the words of ``text`` and pairs of neighbouring words as ``terms``, and their ``features``."""
    words = lines.withColumn("words", F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|[.](?![0-9])"), ""))
    terms = NGram(n=2, inputCol="words", outputCol="pairs").transform(words).withColumn("terms", F.concat("words", "pairs")).drop("words", "pairs")
    return HashingTF(numFeatures=_FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms)


def _fit(data: DataFrame) -> tuple[LogisticRegressionModel, PipelineModel]:
    """The classifier that finds notices and the one that names their families.

    One classifier for both would need a coefficient for every term and family,
    and the driver holds dozens of copies of them all while it fits. Ordinary
    text has most of the terms and no family, so only the first one reads it.
    """
    settings = {"regParam": 0.01, "maxIter": 50, "weightCol": "weight", "rawPredictionCol": ""}
    notice = LogisticRegression(labelCol="is_notice", probabilityCol="notice_chances", predictionCol="", **settings)
    used = VarianceThresholdSelector(featuresCol="features", outputCol="used")  # terms that some notice has
    family = LogisticRegression(family="multinomial", featuresCol="used", labelCol="listed", probabilityCol="family_chances", predictionCol="named", **settings)
    labelled = data.withColumn("is_notice", (F.col("label") > 0).cast("double")).withColumn("listed", F.col("label") - 1)
    notices, others = labelled.agg(F.sum(F.expr("weight * is_notice")), F.sum(F.expr("weight * (1 - is_notice)"))).first()
    weighed = labelled.withColumn("weight", F.expr("weight * if(label > 0, 1, %r)" % (_ORDINARY_WEIGHT * notices / others)))
    return notice.fit(weighed), Pipeline(stages=[used, family]).fit(labelled.filter("label > 0"))


def _judged(lines: DataFrame, notice: LogisticRegressionModel, family: PipelineModel) -> DataFrame:
    """The likely notices among ``lines``.

    ``any`` is the probability that a line is a notice, ``best`` that of its
    likeliest family, and ``prediction`` the number of that family, or 0 if
    the line is less likely to be of it than to be no notice.
    """
    likely = notice.transform(lines).withColumn("any", vector_to_array("notice_chances")[1]).filter("any >= 0.5")
    return (family.transform(likely).withColumn("best", F.col("any") * F.array_max(vector_to_array("family_chances")))
            .withColumn("prediction", F.when(F.col("best") > 1 - F.col("any"), F.col("named") + 1).otherwise(0.0)))


def _train(docs: DataFrame) -> tuple[LogisticRegressionModel, PipelineModel, float, float]:
    """The fitted classifiers and two probabilities, calibrated on notices and ordinary lines kept out of the fit.

    Above the first, no notice was given a wrong family. Above the second, no
    ordinary line was taken for a notice; it decides on notices of unlisted families.
    """
    around = ["{}", "{} and more follows here", "this text is {}", "see the file for details {} thank you", "{} by its authors in 2020"]
    rows = [(float(k), frame.format(text), i) for k, texts in enumerate(NOTICES.values()) for text in texts
            for i, frame in enumerate(around)]
    sample = (docs.where("text is not null").select("text").orderBy(F.xxhash64("text"), "text").limit(SAMPLED_DOCUMENTS)
              .select(F.explode(F.split("text", "\n")).alias("text")).where(~F.col("text").rlike(_SIGNS)).distinct()
              .select(F.lit(0.0).alias("label"), "text", F.pmod(F.xxhash64("text"), F.lit(len(around))).cast("int").alias("frame")))
    data = _described(docs.sparkSession.createDataFrame(rows, "label double, text string, frame int").withColumn("weight", F.lit(1.0))
                      .union(sample.withColumn("weight", F.lit(_SAMPLE_WEIGHT))), "text").coalesce(1).persist()
    notice, family = _fit(data.filter("frame <> 2"))
    wrong, alarm = _judged(data.filter("frame = 2"), notice, family).agg(
        F.max(F.when(F.expr("prediction <> label and prediction > 0"), F.col("best"))),
        F.max(F.when(F.col("label") == 0, F.col("any")))).first()
    data.unpersist()
    return notice, family, max(0.3, wrong or 0.0), max(0.65, alarm or 0.0)


def find_licences(docs: DataFrame) -> DataFrame:
    """All paragraphs (lines) of the documents that are a licence notice.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per notice: ``doc_id``, ``paragraph`` (its line, from 0),
    ``family``, ``probability`` and ``notice``. A notice of a family that is
    not listed has the family ``unknown``, and the probability that it is a
    notice at all. Documents without a notice, with null texts among them,
    give no row; repeated rows repeat theirs. Lines of at most
    ``SAMPLED_DOCUMENTS`` documents are used to fit the classifier.
    """
    notice, family, limit, notice_limit = _train(docs)
    lines = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("paragraph", "notice")))
    named = _judged(_described(lines, "notice"), notice, family)

    listed = F.array(*(F.struct(F.lit(float(k)).alias("family"), F.array(*map(F.lit, sorted(own))).alias("own"),
                                F.array(*map(F.lit, sorted(own - _COMMON))).alias("naming"))
                       for k, name in enumerate(FAMILIES[:-1]) if k for own in (set(text.split()) for text in NOTICES[name])))
    share = lambda words: F.size(F.array_intersect("terms", words)) / F.size(words)
    likeness = F.array_max(F.transform(F.filter(listed, lambda n: n["family"] == F.col("prediction")),
                                       lambda n: F.when(share(n["naming"]) > 0.5, share(n["own"])).otherwise(0.0)))
    return (named.filter("prediction > 0")
            .withColumn("confirmed", (F.col("best") >= limit) & F.coalesce(likeness >= _CONFIRMED, F.lit(False)))
            .filter(F.col("confirmed") | (F.col("any") > notice_limit))
            .select("doc_id", "paragraph",
                    F.when(F.col("confirmed"), F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1))
                    .otherwise(FAMILIES[-1]).alias("family"),
                    F.when(F.col("confirmed"), F.col("best")).otherwise(F.col("any")).alias("probability"), "notice"))
