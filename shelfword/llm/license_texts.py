"""Reference data for licence detection: licence names and excerpts of their published texts."""

from typing import NamedTuple

NO_LICENSE, UNKNOWN = "none", "unknown"


class Template(NamedTuple):
    family: str
    license_id: str
    text: str


def _build_gnu_names(
    abbr: str, title: str, versions: tuple[str, ...]
) -> dict[str, list[str]]:
    names = {abbr: [f"GNU {title} License", f"GNU {abbr}"]}
    for version in versions:
        number = version.removesuffix(".0")
        names[f"{abbr}-{version}"] = [
            f"GNU {title} License, version {number}",
            f"{abbr}v{number}",
        ]
    return names


def _build_creative_commons_names(*codes: str) -> dict[str, list[str]]:
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    names = {}
    for code in codes:
        aliases = [
            f"CC {code}",
            "Creative Commons " + "-".join(map(terms.get, code.split("-"))),
        ]
        names[f"CC-{code}"] = [f"{alias} license" for alias in aliases]
        for version in ("2.0", "3.0", "4.0"):
            names[f"CC-{code}-{version}"] = [f"{alias} {version}" for alias in aliases]
    return names


# Licence names as cited in notices, keyed by family and SPDX identifier. Unversioned identifiers
# cover notices that state no version.
LICENSE_NAMES = {
    "mit": {"MIT": ["MIT License"]},
    "isc": {"ISC": ["ISC License"]},
    "bsd": {
        "BSD": ["BSD License", "BSD-style license"],
        "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    },
    "apache": {
        "Apache": ["Apache License"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0",
        ],
    },
    "gpl": _build_gnu_names("GPL", "General Public", ("2.0", "3.0")),
    "lgpl": _build_gnu_names("LGPL", "Lesser General Public", ("2.1", "3.0")),
    "agpl": _build_gnu_names("AGPL", "Affero General Public", ("3.0",)),
    "mpl": {
        "MPL": ["Mozilla Public License"],
        "MPL-2.0": ["Mozilla Public License 2.0"],
    },
    "epl": {
        "EPL": ["Eclipse Public License"],
        "EPL-2.0": ["Eclipse Public License 2.0"],
    },
    "cc-by": _build_creative_commons_names("BY"),
    "cc-by-sa": _build_creative_commons_names("BY-SA"),
    "cc-by-nd": _build_creative_commons_names("BY-ND"),
    "cc-by-nc": _build_creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "public-domain": {
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
        "Unlicense": ["Unlicense"],
    },
}

# Common notice sentences, with a placeholder for the licence name.
NOTICE_FORMATS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "License: {}",
)

# Excerpts of the licences' own texts and standard headers.
LICENSE_TEMPLATES = (
    Template(
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mit",
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "isc",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "bsd",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    Template(
        "bsd",
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    Template(
        "bsd",
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    Template(
        "apache",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        Template(
            family,
            f"{family.upper()}-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {title} License as published by the Free Software Foundation, "
            f"either version {version.removesuffix('.0')} of the License, or (at your option) any "
            "later version.",
        )
        for family, title, version in (
            ("gpl", "General Public", "2.0"),
            ("gpl", "General Public", "3.0"),
            ("lgpl", "Lesser General Public", "2.1"),
            ("lgpl", "Lesser General Public", "3.0"),
            ("agpl", "Affero General Public", "3.0"),
        )
    ),
    Template(
        "mpl",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "epl",
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at",
    ),
    Template(
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "public-domain",
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ),
    *(
        Template("proprietary", "All-Rights-Reserved", text)
        for text in (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Все права защищены.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced in any form without the prior written "
            "permission of the publisher.",
        )
    ),
)

# Examples for the unknown class: licences outside the families above, and terms that name none.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "European Union Public License, version 1.2",
    "GNU Free Documentation License, version 1.3",
    "Open Database License",
    "Open Font License, Version 1.1",
    "Open Government License 3.0",
    "zlib License",
)
OTHER_LICENSE_TERMS = (
    "Use of this software is subject to the terms of the license agreement.",
    "Permission is granted to copy this material for personal and educational use only.",
    "See the LICENSE file for the terms under which you may use and distribute this work.",
)

# Negative examples that share vocabulary with notices. Some have a placeholder for any word.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache helicopter landed under the bridge.",
    "The Apache web server was released as version 2.0 in the spring.",
    "He lost his driving license and may not use the car.",
    "The town issued a {} license last year.",
    "A license is required for this kind of {}.",
    "They applied for a {} license, and the license fee was waived.",
    "The general public is free to use the commons.",
    "All seats are reserved, and all passengers have the same rights.",
    "The prisoner was released under the terms of the agreement.",
    "Version 3 of the software is available, with a copy of the source code.",
    "A gnu was seen by the creative team during the eclipse.",
    "This work is done by a licensed electrician.",
    "Please send a copy of this file by mail, and cc the author.",
)


def templates() -> list[Template]:
    """Return the templates used to confirm a family: licence names, SPDX tags and text excerpts."""
    name_templates = [
        Template(family, license_id, text)
        for family, licenses in LICENSE_NAMES.items()
        for license_id, names in licenses.items()
        for text in (*names, f"SPDX-License-Identifier: {license_id}")
    ]
    return [*name_templates, *LICENSE_TEMPLATES]
