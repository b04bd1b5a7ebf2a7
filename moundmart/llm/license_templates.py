"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.operators.frames import stack_rows

# Common one-line notices and the opening sentences of the published license texts.
LICENSE_PHRASES = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "under the BSD License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "Proprietary": ["All rights reserved"],
}
# GNU license code -> (title, versions).
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
# Creative Commons license code -> title.
CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def list_license_phrases() -> list[tuple[str, str]]:
    """Return all built-in (license identifier, phrase) pairs."""
    pairs = [(name, text) for name, texts in LICENSE_PHRASES.items() for text in texts]
    for code, (title, versions) in GNU_LICENSES.items():
        for version in versions:
            name = f"{code}-{float(version)}"
            fsf_clause = "as published by the Free Software Foundation, either"
            pairs += [
                (name, f"{title} {clause} version {version}")
                for clause in ("", fsf_clause)
            ]
    for code, title in CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            name = f"CC-{code}-{version}"
            pairs += [
                (name, f"CC {code} {version}"),
                (name, f"Creative Commons {title} {version}"),
            ]
    return pairs


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with `license` and `text` columns."""
    rows = (
        {"license": F.lit(name), "text": F.lit(text)}
        for name, text in list_license_phrases()
    )
    return spark.range(1, numPartitions=1).select(stack_rows(rows))
