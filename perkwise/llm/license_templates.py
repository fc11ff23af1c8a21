"""Built-in templates for the license scanner, keyed by SPDX identifier.

Includes the public texts of short permissive licenses, the standard headers of longer licenses,
and one-line notices that reference a license by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": f"{_BSD_TERMS} {_BSD_WARRANTY}",
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_WARRANTY}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
# GNU licenses as (short name, full name, version).
GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)
# Creative Commons license terms by abbreviation, and the supported versions.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
# License names as they appear in a notice after a prefix such as "Licensed under".
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0",
}
NOTICE_VERBS = ("Licensed", "Released", "Distributed")


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return all built-in templates as a DataFrame with `license` and `text` columns."""
    texts = list(LICENSE_TEXTS.items())
    names = list(LICENSE_NAMES.items())
    for short_name, name, version in GNU_LICENSES:
        identifier = f"{short_name}-{float(version)}"
        texts.append(
            (f"{identifier}-or-later", _GNU_HEADER.format(name=name, version=version))
        )
        names.append((identifier, f"the {name}, version {version}"))
    for short_name, terms in CREATIVE_COMMONS_TERMS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            names.append((f"CC-{short_name}-{version}", f"CC {short_name} {version}"))
            texts.append(
                (f"CC-{short_name}-{version}", f"Creative Commons {terms} {version}")
            )
    notices = [
        (spdx, f"{verb} under {name}") for spdx, name in names for verb in NOTICE_VERBS
    ]
    return spark.createDataFrame(texts + notices, "license string, text string")
