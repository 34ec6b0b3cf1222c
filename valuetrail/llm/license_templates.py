"""License statements, notices and texts to look for, by SPDX-style name.

A long license text is known by its opening passage.
"""

from __future__ import annotations

from collections.abc import Iterator

TEMPLATES: dict[str, str] = {
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "BSD-notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "Public-domain": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, for any purpose, commercial or non-commercial."
    ),
    "Apache-2.0-text": (
        'TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the '
        "terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this "
        'document. "Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is '
        'granting the License. "Legal Entity" shall mean the union of the acting entity and all other entities that'
        " control, are controlled by, or are under common control with that entity. For the purposes of this "
        'definition, "control" means (i) the power, direct or indirect, to cause the direction or management of '
        "such entity, whether by contract or otherwise"
    ),
    "GPL-2.0-text": (
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast,"
        " the GNU General Public License is intended to guarantee your freedom to share and change free software--"
        "to make sure the software is free for all its users. This General Public License applies to most of the "
        "Free Software Foundation's software and to any other program whose authors commit to using it. (Some other"
        " Free Software Foundation software is covered by the GNU Lesser General Public License instead.) You can "
        "apply it to your programs, too."
    ),
    "GPL-3.0-text": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
        "licenses for most software and other practical works are designed to take away your freedom to share and "
        "change the works. By contrast, the GNU General Public License is intended to guarantee your freedom to "
        "share and change all versions of a program--to make sure it remains free software for all its users."
    ),
    "LGPL-2.1-text": (
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast,"
        " the GNU General Public Licenses are intended to guarantee your freedom to share and change free software"
        "--to make sure the software is free for all its users. This license, the Lesser General Public License, "
        "applies to some specially designated software packages--typically libraries--of the Free Software "
        "Foundation and other authors who decide to use it."
    ),
    "LGPL-3.0-text": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
        "of the GNU General Public License, supplemented by the additional permissions listed below."
    ),
    "AGPL-3.0-text": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."
    ),
    "MPL-2.0-text": (
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns '
        'Covered Software. 1.2. "Contributor Version" means the combination of the Contributions of others (if any)'
        ' used by a Contributor and that particular Contributor\'s Contribution. 1.3. "Contribution" means Covered '
        "Software of a particular Contributor."
    ),
    "CC0-1.0-text": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        'Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original '
        'work of authorship and/or a database (each, a "Work").'
    ),
    "GPL-2.0-notice": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version."
    ),
    "LGPL-2.1-notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version."
    ),
    "LGPL-3.0-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "AGPL-3.0-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2."
    ),
    "LGPL-2.0-text": (
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast,"
        " the GNU General Public Licenses are intended to guarantee your freedom to share and change free software"
        "--to make sure the software is free for all its users. This license, the Library General Public License, "
        "applies to some specially designated Free Software Foundation software, and to any other libraries whose "
        "authors decide to use it."
    ),
    "LGPL-2.0-notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library"
        " General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version."
    ),
}

VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "offered", "shared", "licenced")
LEADS = (
    "under the", "under", "under a", "under an", "terms of the", "conditions of the", "subject to the", "governed by the",
    "covered by the",
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "MIT Open Source License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": [
        "Apache License 2.0", "Apache License Version 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0",
    ],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons Zero", "Creative Commons CC0", "CC0 Public Domain Dedication"],
}
for _short, _long, _versions in (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    _names = [f"GNU {_long}", _long, f"GNU {_short}", f"{_short}"]
    NAMES[_short] = [*_names, f"{_short} License"]
    for _version in _versions:
        NAMES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
            *[f"{name} {mark}{_version}" for name in _names for mark in ("version ", "v", "")],
            *[f"version {_version} of the {name}" for name in _names],
            f"{_short}v{_version}", f"GNU {_short}v{_version}", f"{_short}v{_version} License",
        ]
for _code, _long in CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code}-{_version}"] = [
            f"CC {_code} {_version}", f"Creative Commons {_long} {_version}", f"Creative Commons {_code} {_version}",
        ]


def usual_statements(least_words: int) -> Iterator[tuple[str, str]]:
    """License name and wording of short statements such as "distributed under the terms of the MIT License".

    Wordings start as late as leaves them ``least_words`` words.
    """
    for license_name, names in NAMES.items():
        for name in {*names, *[n.replace("License", "Licence") for n in names]}:
            for lead in LEADS:
                core = f"{lead} {name}"
                missing = least_words - len(core.replace("-", " ").replace(".", " ").split())
                if missing <= 0:
                    yield license_name, core
                elif lead.startswith("under") and missing <= 2:
                    for verb in VERBS:
                        for be in ("is", "are") if missing == 2 else ("",):
                            yield license_name, f"{be} {verb} {core}".strip()
