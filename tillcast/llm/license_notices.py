"""Default notice templates for the license scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit

# Opening or distinctive excerpts of public license texts, keyed by SPDX identifier.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-GNU": (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation"
    ),
}

# Short phrases that documents commonly use to refer to a license.
LICENSE_MENTIONS = {
    "MIT": ("under the MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("under the ISC License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("Lesser General Public License, version 3",),
    "AGPL-3.0": ("Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Creative Commons licenses are generated as the cross product of the listed condition combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_creative_commons_notices() -> list[tuple[str, str]]:
    notices = []
    for code in _CC_COMBINATIONS:
        long_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in _CC_VERSIONS:
            spdx_id = f"CC-{code}-{version}"
            notices += [
                (spdx_id, f"CC {code} {version}"),
                (spdx_id, f"Creative Commons {long_name} {version}"),
            ]
    return notices


def create_license_templates(spark: SparkSession) -> DataFrame:
    """Return templates for common licenses as ``license`` and ``text`` columns. A license may have several."""
    notices = [*LICENSE_EXCERPTS.items(), *_build_creative_commons_notices()]
    notices += [
        (name, phrase)
        for name, phrases in LICENSE_MENTIONS.items()
        for phrase in phrases
    ]
    notices += [
        (name, f"SPDX-License-Identifier: {name}")
        for name in LICENSE_MENTIONS
        if not name.startswith("LicenseRef")
    ]
    names, texts = (lit(list(column)) for column in zip(*notices))
    return spark.tvf.inline(arrays_zip(names, texts)).toDF("license", "text")
