"""Built-in licence catalogue of full texts, digests, and common one-line notices.

A larger catalogue, such as the full SPDX list, can be passed to ``scan_licences`` instead.
"""

from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, explode, inline, lit, split, struct

_TEXTS = Path(__file__).parent / "licence_texts"

# SPDX identifier -> (category, aliases used in notices).
_UNVERSIONED = {
    "MIT": ("permissive", ["MIT", "Expat"]),
    "ISC": ("permissive", ["ISC"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD"]),
    "Zlib": ("permissive", ["zlib"]),
    "Unlicense": ("public-domain", ["Unlicense"]),
}
# Versioned licences: family -> (category, aliases, versions).
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_FAMILIES = {
    "Apache": ("permissive", ["Apache Software"], ("1.1", "2.0")),
    "BSL": ("permissive", ["Boost Software"], ("1.0",)),
    "MPL": ("copyleft", ["Mozilla Public"], ("1.1", "2.0")),
    "EPL": ("copyleft", ["Eclipse Public"], ("1.0", "2.0")),
    "GPL": ("copyleft", ["GNU GPL", "GNU General Public"], ("1.0", "2.0", "3.0")),
    "LGPL": (
        "copyleft",
        ["GNU LGPL", "GNU Lesser General Public"],
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("copyleft", ["GNU AGPL", "GNU Affero General Public"], ("3.0",)),
    "GFDL": ("copyleft", ["GNU Free Documentation"], ("1.2", "1.3")),
    "CC0": ("public-domain", ["Creative Commons Zero"], ("1.0",)),
    **{
        f"CC-BY{suffix}": (
            category,
            [f"Creative Commons Attribution{terms}"],
            _CREATIVE_COMMONS_VERSIONS,
        )
        for suffix, category, terms in (
            ("", "permissive", ""),
            ("-SA", "copyleft", "-ShareAlike"),
            ("-ND", "restricted", "-NoDerivatives"),
            ("-NC", "restricted", "-NonCommercial"),
            ("-NC-SA", "restricted", "-NonCommercial-ShareAlike"),
            ("-NC-ND", "restricted", "-NonCommercial-NoDerivatives"),
        )
    },
}

# Canonical digests of the official texts of long licences. Where there is a second digest, it
# covers the text up to "END OF TERMS AND CONDITIONS", excluding the "how to apply" appendix.
_LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

# A notice consists of one phrase from each group, in order, followed by a licence name.
_NOTICE_PHRASES = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under"),
    ("", "the", "a", "the terms of the"),
)


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return one row per known variant: ``licence``, ``category``, and ``text`` or ``digest``.

    The categories are ``public-domain``, ``permissive``, ``copyleft`` and ``restricted``. A
    standalone "All rights reserved" line maps to ``LicenseRef-Proprietary``.
    """
    licence_info = _licence_names()
    prefixes = ["SPDX-License-Identifier:", *map(" ".join, product(*_NOTICE_PHRASES))]
    aliases = _create_catalogue_df(
        spark,
        [
            (key, category, "|".join(names))
            for key, (category, names) in licence_info.items()
        ],
    )
    notices = (
        aliases.withColumn("name", explode(split("text", r"\|")))
        .withColumn("opening", explode(split(lit("|".join(prefixes)), r"\|")))
        .select("licence", "category", concat_ws(" ", "opening", "name").alias("text"))
    )
    full_texts = [("LicenseRef-Proprietary", "restricted", "All rights reserved.")]
    for path in sorted(_TEXTS.glob("*.txt")):
        title, body = path.read_text("utf-8").split("\n\n", 1)
        variants = (body, f"{title}\n{body}", f"The {title} ({path.stem})\n{body}")
        full_texts += [
            (path.stem, licence_info[path.stem][0], text) for text in variants
        ]
    digest_rows = [
        (licence, licence_info[licence][0], digest)
        for licence, digest in _LONG_TEXT_DIGESTS
    ]
    digests = _create_catalogue_df(spark, digest_rows).withColumnRenamed(
        "text", "digest"
    )
    return notices.union(_create_catalogue_df(spark, full_texts)).unionByName(
        digests, allowMissingColumns=True
    )


def _licence_names() -> dict[str, tuple[str, list[str]]]:
    licence_info = {
        licence: (category, [*names, *(f"{name} License" for name in names)])
        for licence, (category, names) in _UNVERSIONED.items()
    }
    for family, (category, names, versions) in _FAMILIES.items():
        for version in versions:
            version_numbers = dict.fromkeys((version, version.removesuffix(".0")))
            version_labels = [
                f"{prefix}{number}"
                for prefix in ("", "v", "version ")
                for number in version_numbers
            ]
            suffixes = [
                *version_labels,
                *(f"License {label}" for label in version_labels),
                f"{version} License",
                f"{version} International License",
            ]
            aliases = [
                f"{name} {suffix}" for name in (family, *names) for suffix in suffixes
            ]
            licence_info[f"{family}-{version}"] = (category, aliases)
    return licence_info


def _create_catalogue_df(
    spark: SparkSession, rows: list[tuple[str, str, str]]
) -> DataFrame:
    row_structs = array(*(struct(*map(lit, row)) for row in rows))
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(row_structs))
        .toDF("licence", "category", "text")
    )
