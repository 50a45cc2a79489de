"""License titles and declaration templates. Notices use each license's standard wording."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN, NONE = "unknown", "none"


class LicenseFamily(NamedTuple):
    name: str
    usage: str
    titles: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _creative_commons_family(
    name: str, usage: str, *variants: tuple[str, str]
) -> LicenseFamily:
    """Build a Creative Commons family from (abbreviation, full name) pairs of license conditions."""
    titles = [
        title
        for abbreviation, full_name in variants
        for title in (
            f"CC {abbreviation}",
            f"CC {abbreviation} 3.0",
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} License",
            f"a Creative Commons {full_name} 4.0 International License",
            f"https://creativecommons.org/licenses/{abbreviation}/4.0/",
        )
    ]
    return LicenseFamily(name, usage, tuple(titles))


def _gnu_family(name: str, title: str, *versions: str) -> LicenseFamily:
    versioned_titles = [
        variant
        for version in versions
        for variant in (
            f"the GNU {title}, version {version}",
            f"the GNU {title} v{version}",
            f"{name}v{version}",
            f"{name}-{float(version)}",
            f"{name}-{float(version)}-or-later",
        )
    ]
    notices = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the GNU {title} as published by the Free Software Foundation",
        f"You should have received a copy of the GNU {title} along with this program.",
        f"See the GNU {title} for more details.",
    )
    return LicenseFamily(
        name,
        "copyleft",
        (f"the GNU {title}", f"the {name}", *versioned_titles),
        notices,
    )


# Ordered from most restrictive to most permissive.
FAMILIES = (
    LicenseFamily(
        "proprietary",
        "restricted",
        (),
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    _creative_commons_family(
        "CC-BY-NC",
        "restricted",
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    _creative_commons_family(
        "CC-BY-ND", "restricted", ("BY-ND", "Attribution-NoDerivatives")
    ),
    _gnu_family("AGPL", "Affero General Public License", "3"),
    _gnu_family("GPL", "General Public License", "2", "3"),
    _gnu_family("LGPL", "Lesser General Public License", "2.1", "3"),
    _creative_commons_family(
        "CC-BY-SA", "copyleft", ("BY-SA", "Attribution-ShareAlike")
    ),
    LicenseFamily(
        "MPL",
        "copyleft",
        (
            "the Mozilla Public License",
            "the Mozilla Public License, version 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at"
            " https://mozilla.org/MPL/2.0/.",
        ),
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        (
            "the Apache License",
            "the Apache License, Version 2.0",
            "the Apache 2.0 license",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    _creative_commons_family("CC-BY", "permissive", ("BY", "Attribution")),
    LicenseFamily(
        "BSD",
        "permissive",
        (
            "the BSD License",
            "a BSD-style license",
            "the 3-clause BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    LicenseFamily(
        "MIT",
        "permissive",
        ("the MIT License", "an MIT-style license", "the Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    LicenseFamily(
        "public-domain",
        "permissive",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
)

# License declaration templates; {} is a placeholder for the license title.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "Published under the terms of {}.",
    "This work is licensed under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Titles of licenses not covered by FAMILIES; {} is a placeholder for any name.
OTHER_TITLES = (
    "the {} License",
    "the {} License, Version 2.0",
    "the {} Public License",
    "the {} Public License, version 3",
    "the {} Community License Agreement",
    "the Eclipse Public License 2.0",
    "the Open Government Licence v3.0",
    "the SIL Open Font License, Version 1.1",
    "{}-1.0",
)

# Sentences that use license vocabulary but do not declare a license.
HARD_NEGATIVES = (
    "She studied at MIT.",
    "The MIT campus lies across the river.",
    "Er kommt mit der Bahn.",
    "The Apache web server was restarted.",
    "Version 2.0 was released under pressure.",
    "He lost his fishing license.",
    "The bar is licensed under local law.",
    "The park is open to the general public.",
    "A gnu is an antelope.",
    "All seats are reserved.",
    "They fought for the rights of all.",
    "Please reply by mail and cc the team.",
    "The commons were a creative place.",
    "The prisoner was released under the terms of the treaty.",
    "This work is hard.",
    "Mozilla makes a browser, and BSD is an operating system.",
)


def templates(family: LicenseFamily) -> list[str]:
    statements = [
        template.format(title)
        for title in family.titles
        for template in STATEMENT_TEMPLATES
    ]
    return [*statements, *family.notices]
