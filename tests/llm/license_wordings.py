"""Synthetic test statements labelled with the licences they grant. All are held out from model training."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

LICENSES_BY_STATEMENT = {
    "The plugin is open source and ships with the MIT license.": {"MIT"},
    "Feel free to fork it: everything here falls under the MIT Licence.": {"MIT"},
    "This library is MIT-licensed.": {"MIT"},
    "Contributions are accepted on the basis of the Apache License 2.0.": {
        "Apache-2.0"
    },
    "Model weights are published as Apache 2.0.": {"Apache-2.0"},
    "The old branch remains under the Apache Software License, Version 1.1.": {
        "Apache"
    },
    "We publish the solver with a Simplified BSD License.": {"BSD-2-Clause"},
    "The toolkit carries a BSD-3-Clause notice in each file.": {"BSD-3-Clause"},
    "You can copy the scripts as the BSD license allows.": {"BSD"},
    "The firmware may be shared according to the GNU General Public License, version 3.": {
        "GPL-3.0"
    },
    "This theme inherits the GNU GPL from its parent.": {"GPL"},
    "Source code is offered as GNU GPLv2.": {"GPL-2.0"},
    "The game is free software under GPLv3.": {"GPL-3.0"},
    "The server is provided subject to the GNU Affero General Public License v3.0.": {
        "AGPL-3.0"
    },
    "Linking is permitted by the GNU Lesser General Public License, version 3.": {
        "LGPL-3.0"
    },
    "Files in this folder follow the Mozilla Public License 2.0.": {"MPL-2.0"},
    "The add-on stays under the Mozilla Public License Version 1.1.": {"MPL"},
    "Map data by its contributors, CC BY-SA 2.0.": {"CC-BY-SA-2.0"},
    "This open access article may be reused under the Creative Commons Attribution License.": {
        "CC-BY"
    },
    "Slides: Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International.": {
        "CC-BY-NC-ND-4.0"
    },
    "Dieser Text steht unter der Lizenz CC BY-ND 3.0.": {"CC-BY-ND-3.0"},
    "The measurements are given away as CC0 1.0 Universal.": {"CC0-1.0"},
    "I put these snippets out with the Unlicense.": {"Unlicense"},
    "Copyright 1999 Example Press, all rights reserved worldwide.": {
        ALL_RIGHTS_RESERVED
    },
    "© Éditions Exemple. Tous droits réservés pour tous pays.": {ALL_RIGHTS_RESERVED},
    "SPDX-License-Identifier: GPL-2.0 OR LGPL-2.1": {"GPL-2.0", "LGPL-2.1"},
    "SPDX-License-Identifier: BSD-2-Clause OR MPL-2.0": {"BSD-2-Clause", "MPL-2.0"},
    "Articles are CC BY 4.0, whereas the photographs are CC BY-NC 3.0.": {
        "CC-BY-4.0",
        "CC-BY-NC-3.0",
    },
    "The core is BSD-3-Clause; the examples are BSD-2-Clause.": {
        "BSD-3-Clause",
        "BSD-2-Clause",
    },
    "Choose the GNU General Public License, version 2, or the MIT License.": {
        "GPL-2.0",
        "MIT",
    },
    "We use the MIT License rather than the GNU General Public License.": {"MIT"},
    "The logo is not covered by the Apache License, Version 2.0.": set(),
    "These fonts were never distributed under the BSD License.": set(),
    "Our terms are incompatible with the GNU General Public License.": set(),
    "The talk traced the history of the GNU General Public License.": set(),
    "Does anybody know what the MIT License says about patents?": set(),
    "Licensed under the Eclipse Public License, Version 2.0.": set(),
    "Permission is granted to copy this manual under the GNU Free Documentation License, Version 1.3.": set(),
    "Distributed under the Boost Software License, Version 1.0.": set(),
    "This package is released under the ISC License.": set(),
    "Licensed under the European Union Public Licence 1.2.": set(),
    "The Apache helicopter pilot renewed the license in March.": set(),
    "Members of the general public need a license to sell fireworks.": set(),
    "All tables are reserved, and the rights to the film were sold.": set(),
}
