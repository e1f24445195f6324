"""Text templates for license detection: common license names and standard passages."""

# Sentences that declare a license by name.
NOTICES = (
    "This work is licensed under {}.",
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
)
SPDX_NOTICE = "SPDX-License-Identifier: {}"

# Negated forms of NOTICES. The wording is otherwise the same, so the model learns only negation.
NEGATED_NOTICES = (
    "This work is not licensed under {}.",
    "Never licensed under {}.",
    "Not released under {}.",
    "No longer distributed under the terms of {}.",
    "The content is not available under {}.",
    "Use of this source code is not governed by {}.",
)

LICENSE_NAMES = {
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "ISC": ("the ISC License",),
    "zlib": ("the zlib License",),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "Artistic": ("the Artistic License", "the Artistic License 2.0"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "the MPL",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License", "the EPL"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
}

SPDX_IDS = {
    "MIT": ("MIT",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "zlib": ("Zlib",),
    "Apache": ("Apache-2.0",),
    "Artistic": ("Artistic-2.0",),
    "MPL": ("MPL-2.0",),
    "EPL": ("EPL-1.0", "EPL-2.0"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "GFDL": ("GFDL-1.3",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# One- or two-word keywords that distinguish families, which share most of their wording. A template
# that contains one of its family's keywords only matches paragraphs that also contain one.
FAMILY_KEYWORDS = {
    "MIT": ("MIT", "Expat"),
    "BSD": ("BSD",),
    "ISC": ("ISC",),
    "zlib": ("zlib",),
    "Apache": ("Apache",),
    "Artistic": ("Artistic",),
    "MPL": ("Mozilla", "MPL"),
    "EPL": ("Eclipse", "EPL"),
    "GPL": ("GNU General", "GPL", "GPLv2", "GPLv3"),
    "LGPL": ("Lesser General", "Library General", "LGPL", "LGPLv2", "LGPLv3"),
    "AGPL": ("Affero", "AGPL", "AGPLv3"),
    "GFDL": ("Free Documentation", "GFDL"),
    "CC-BY": ("CC BY", "Commons Attribution"),
    "CC-BY-SA": ("BY SA", "ShareAlike"),
    "CC-BY-ND": ("BY ND", "NoDerivatives"),
    "CC-BY-NC": ("BY NC", "NonCommercial"),
    "public-domain": ("CC0", "Unlicense", "public domain"),
}

# A paragraph with no confirmed family counts as a notice only if it contains one of these words.
LEGAL_WORDS = """license licence licenses licensed licensee licensor copyright permission
    redistribute redistribution redistributions warranty warranties"""

# The family of notices that grant no rights. A license grant takes precedence over them.
PROPRIETARY_FAMILY = "proprietary"
PROPRIETARY_NOTICES = (
    "All rights reserved.",
    "Proprietary and confidential.",
    "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    "No part of this publication may be reproduced without prior written permission.",
)

GNU_TEMPLATES = (
    "GNU {}General Public License Version",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.",
    "You should have received a copy of the GNU {}General Public License along with this program.",
    "See the GNU {}General Public License for more details.",
)

# Titles and sentences from the license texts or their standard file headers.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        "The origin of this software must not be misrepresented; you must not claim that you "
        "wrote the original software.",
    ),
    "Apache": (
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
        "defined by Sections 1 through 9 of this document.",
    ),
    "Artistic": (
        "The intent of this document is to state the conditions under which a Package may be "
        "copied, such that the Copyright Holder maintains some semblance of artistic control over "
        "the development of the package",
    ),
    "MPL": (
        "Mozilla Public License Version",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
        "The accompanying program is provided under the terms of this Eclipse Public License",
    ),
    "GPL": tuple(template.format("") for template in GNU_TEMPLATES),
    "LGPL": (
        *(
            template.format(variant)
            for variant in ("Lesser ", "Library ")
            for template in GNU_TEMPLATES
        ),
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
    ),
    "AGPL": tuple(template.format("Affero ") for template in GNU_TEMPLATES),
    "GFDL": (
        "GNU Free Documentation License Version",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3 or any later version published by the "
        "Free Software Foundation",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    PROPRIETARY_FAMILY: PROPRIETARY_NOTICES,
}

# Synthetic license names and passages, used as training examples for the unknown class.
UNKNOWN_NAMES = (
    "the Harbor License",
    "the Meadow Public License, version 1.1",
    "the Quartz Community License Agreement",
    "the Lantern Open Data License 2.0",
    "a custom license",
    "the license that can be found in the LICENSE file",
)
UNKNOWN_PASSAGES = (
    SPDX_NOTICE.format("Harbor-1.0"),
    SPDX_NOTICE.format("Meadow"),
    "Harbor Public License Version 1.0",
)

# Synthetic boilerplate clauses that could appear in any license.
GENERIC_CLAUSES = (
    "The licensor grants the licensee a non-exclusive, non-transferable license to use the work.",
    "Use is subject to the terms and conditions of the license agreement.",
    'The software is provided "as is", without warranty of any kind, express or implied.',
    "Any implied warranties of merchantability and fitness for a particular purpose are excluded.",
    "In no event shall the authors or copyright holders be liable for any damages.",
    "You may copy and distribute verbatim copies, provided that you keep all copyright notices.",
    "You may modify your copy of the work, provided that each changed file carries this license.",
    "Permission is granted to use and redistribute the material, provided that this notice stays.",
    "The name of the author may not be used to endorse products without prior written permission.",
    "If you do not accept this license, your rights under it terminate automatically.",
    "Each contributor hereby grants you a worldwide, royalty-free patent license.",
    "Everyone is permitted to copy this license document, but not to change it.",
)

# Synthetic sentences that share vocabulary with notices but do not declare a license.
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license that year.",
    "The Apache server was upgraded to version 2.0 last week.",
    "The general public is invited to the opening, free of charge.",
    "The prisoner was released under the terms of an amnesty.",
    "All seats are reserved, and the rights of passengers are listed at the door.",
    "A licensed electrician must do this work under the floor.",
    "The gnu is an antelope, and BSD is an operating system.",
    "Creative people meet on the commons to share a meal.",
    "Mozilla and Eclipse released a new version of the source code.",
    "The content is available in any form, unless otherwise noted.",
    "Send a copy of this file by mail, and cc the foundation.",
    "You may not use this domain without permission, except in public.",
    "Copyright (c) 2004 The Example Authors, Inc. and other contributors.",
    "If you have any of these files, you should copy them to the new version of the program.",
    "This is a list of the conditions under which the function may be used in your code.",
    "The documentation for this package is provided in the following form, as shown below.",
    "See the manual for more details on how to use or modify the software.",
    "It must not be assumed that all of the work can be done without any help from others.",
    "The library was published by a foundation, and you can obtain one copy for a small fee.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return every known license template as a ``(family, text)`` pair."""
    template_specs = [
        (LICENSE_NAMES, NOTICES),
        (SPDX_IDS, [SPDX_NOTICE]),
        (LICENSE_PASSAGES, ["{}"]),
    ]
    return [
        (family, format_string.format(value))
        for values_by_family, format_strings in template_specs
        for family, values in values_by_family.items()
        for value in values
        for format_string in format_strings
    ]


def build_unknown_notices() -> list[str]:
    named_notices = (
        notice.format(name) for name in UNKNOWN_NAMES for notice in NOTICES
    )
    return [*named_notices, *UNKNOWN_PASSAGES, *GENERIC_CLAUSES]


def build_negated_notices() -> list[str]:
    names = [name for family_names in LICENSE_NAMES.values() for name in family_names]
    return [notice.format(name) for name in names for notice in NEGATED_NOTICES]
