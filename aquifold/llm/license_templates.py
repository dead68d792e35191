"""Reference data for license detection: license names and the text of their standard notices."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A license definition. ``identifier`` is the SPDX ID, or just its prefix if no version or variant is named."""

    identifier: str
    family: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_licenses(
    prefix: str, title: str, versions: tuple[str, ...]
) -> list[License]:
    licenses = [License(prefix, "gpl", (title, f"GNU {prefix}", f"{prefix} license"))]
    for version in versions:
        short_version = version.removesuffix(".0")
        names = (
            f"{title}, version {short_version}",
            f"{title} v{version}",
            f"{prefix}-{version}",
            f"GNU {prefix}v{short_version}",
        )
        notice = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
            f"as published by the Free Software Foundation, either version {short_version} of the License, or (at your "
            "option) any later version."
        )
        licenses.append(License(f"{prefix}-{version}", "gpl", names, (notice,)))
    return licenses


def _build_creative_commons_licenses(code: str, title: str) -> list[License]:
    names = f"CC {code}", f"Creative Commons {title}"
    versioned = [
        License(
            f"CC-{code}-{version}",
            "creative_commons",
            tuple(f"{name} {version}" for name in names),
        )
        for version in ("2.0", "3.0", "4.0")
    ]
    return [License(f"CC-{code}", "creative_commons", names), *versioned]


LICENSES = (
    License("Apache", "apache", ("Apache License", "Apache Software License")),
    License(
        "Apache-2.0",
        "apache",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    License(
        "BSD",
        "bsd",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "bsd",
        ("BSD-2-Clause", "2-clause BSD License", "Simplified BSD License"),
    ),
    License(
        "BSD-3-Clause",
        "bsd",
        ("BSD-3-Clause", "3-clause BSD License", "New BSD License"),
        (
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission.",
        ),
    ),
    *_build_creative_commons_licenses("BY", "Attribution"),
    *_build_creative_commons_licenses("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_licenses("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_licenses("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_gnu_licenses("GPL", "GNU General Public License", ("2.0", "3.0")),
    *_build_gnu_licenses("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    *_build_gnu_licenses("AGPL", "GNU Affero General Public License", ("3.0",)),
    License(
        "MIT",
        "mit",
        ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    License("MPL", "mozilla", ("Mozilla Public License",)),
    License(
        "MPL-2.0",
        "mozilla",
        (
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    License(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "No part of this publication may be reproduced or transmitted in any form or by any means without the "
            "prior written permission of the publisher.",
        ),
    ),
    License(
        "CC0-1.0",
        "public_domain",
        ("CC0 1.0", "Creative Commons Zero", "CC0 Public Domain Dedication"),
    ),
    License(
        "Unlicense",
        "public_domain",
        ("The Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
)

# Sentence templates with a placeholder for the license name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The text of this page is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
)

# Synthetic negative examples that use license vocabulary but grant none of the licenses above.
HARD_NEGATIVES = (
    "A fishing license is required on all public waters, and must be shown on request.",
    "The general public may attend, but all front seats are reserved.",
    "They studied at MIT and later lost their driving license.",
    "Version 2.0 of the Apache web server was released under great pressure.",
    "The GNU compiler and the Mozilla browser both run on BSD systems.",
    "All rights and duties of the tenant are set out in the terms of the lease.",
    "Creative writing classes meet on the commons, free of charge, by permission of the council.",
    "Send a copy in CC by Friday, with version 3 of the attribution report.",
    "The bar is licensed under the local alcohol act.",
    "This software is distributed under the terms of the Example Corporation Evaluation License.",
)
