"""License templates for license detection, either built in or read from a folder of text files."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit, regexp_replace

# Public texts of the short permissive licenses, split into the paragraphs they share.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """The Software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular
purpose and noninfringement. In no event shall the authors or copyright holders be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the
organization."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

# Maps each SPDX identifier to its license text, opening lines and common notices.
_LICENSE_TEXTS = {
    "0BSD": [f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        """Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/ Terms and
        conditions for use, reproduction, and distribution""",
    ],
    "Artistic-2.0": ["under the terms of the Artistic License 2.0"],
    "BSD-2-Clause": [
        f"{_BSD_GRANT} This software is provided",
        f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}",
        f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "BSD-4-Clause": [
        f"{_BSD_GRANT} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0."],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License 2.0"],
    "ISC": [
        f"{_ISC_GRANT}, {_ISC_CONDITION}",
        f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "under the MIT License",
        f"{_MIT_GRANT}, subject to the following conditions",
        f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}",
    ],
    "MIT-0": [
        "under the MIT-0 License",
        "MIT No Attribution",
        f"{_MIT_GRANT}. {_MIT_DISCLAIMER}",
    ],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event
        will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented"""
    ],
}

# GNU licenses as (identifier, name, version, publication date).
_GNU_LICENSES = (
    ("AGPL-3.0", "Affero General Public", "3", "19 November 2007"),
    ("GFDL-1.2", "Free Documentation", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation", "1.3", "3 November 2008"),
    ("GPL-1.0", "General Public", "1", "February 1989"),
    ("GPL-2.0", "General Public", "2", "June 1991"),
    ("GPL-3.0", "General Public", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General Public", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public", "3", "29 June 2007"),
)
_GNU_NOTICES = (
    "Licensed under the GNU {name} License, version {version}.",
    "GNU {name} License, Version {version}, {date}",
    "under the terms of the GNU {name} License as published by the Free Software Foundation; "
    "either version {version} of the License",
    "under the terms of the GNU {name} License version {version} as published by the Free Software "
    "Foundation",
    "under the terms of the GNU {name} License, Version {version} or any later version",
)
_GNU_PREAMBLES = {
    "AGPL-3.0": """The GNU Affero General Public License is a free, copyleft license for software
    and other kinds of works, specifically designed to ensure cooperation with the community""",
    "GPL-2.0": """By contrast, the GNU General Public License is intended to guarantee your freedom
    to share and change free software--to make sure the software is free for all its users. This
    General Public License applies to most of the Free Software Foundation's software""",
    "GPL-3.0": """The GNU General Public License is a free, copyleft license for software and other
    kinds of works.""",
}

# Creative Commons licenses: the terms that follow "Attribution", and the versions.
_CC_TERMS = {
    "BY": ("",),
    "BY-NC": ("NonCommercial",),
    "BY-NC-ND": ("NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"),
    "BY-NC-SA": ("NonCommercial-ShareAlike",),
    "BY-ND": ("NoDerivatives", "NoDerivs"),
    "BY-SA": ("ShareAlike",),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_built_in_templates() -> Iterator[tuple[str, str]]:
    for name, texts in _LICENSE_TEXTS.items():
        yield from ((name, text) for text in texts)
    for identifier, name, version, date in _GNU_LICENSES:
        for notice in _GNU_NOTICES:
            yield identifier, notice.format(name=name, version=version, date=date)
    yield from _GNU_PREAMBLES.items()
    for identifier in dict.fromkeys(
        [*_LICENSE_TEXTS, *(entry[0] for entry in _GNU_LICENSES)]
    ):
        yield identifier, f"SPDX-License-Identifier: {identifier}"
    for code, spellings in _CC_TERMS.items():
        for version in _CC_VERSIONS:
            texts = [
                f"CC {code} {version}",
                f"creativecommons.org/licenses/{code}/{version}",
            ]
            texts += [
                f"Creative Commons Attribution {terms} {version}" for terms in spellings
            ]
            yield from ((f"CC-{code}-{version}", text) for text in texts)


TEMPLATES = tuple(_generate_built_in_templates())


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return :data:`TEMPLATES` as a DataFrame with ``license`` and ``text`` columns."""
    templates_array = from_json(lit(json.dumps(TEMPLATES)), "array<array<string>>")
    pairs = spark.range(0, 1, 1, 1).select(explode(templates_array).alias("pair"))
    return pairs.selectExpr("pair[0] AS license", "pair[1] AS text")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of license texts, such as the SPDX list, naming each license after its file."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt\z", "").alias(
        "license"
    )
    return spark.read.text(folder, wholetext=True).select(
        license_name, col("value").alias("text")
    )
