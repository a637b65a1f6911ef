"""Default licence templates, as (SPDX identifier, licence text) pairs."""

# Common one-line licence notices.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "EPL-2.0": ("the Eclipse Public License, v 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard headers and grant clauses, taken from the licence texts.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {0} as published by the Free Software Foundation, either version {1} of the License,
or (at your option) any later version. This program is distributed in the hope that it will be
useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0}
along with this program."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {} THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED."""

BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

CLAUSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
        DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": BSD_TERMS.format(""),
    "BSD-3-Clause": BSD_TERMS.format(BSD_ENDORSEMENT),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

# "All rights reserved" also precedes many open licences, so any other match takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"


def default_templates() -> list[tuple[str, str]]:
    """Return clauses, headers, titles, one-line notices and SPDX tags for common licences."""
    names = dict(LICENSE_NAMES)
    templates = list(CLAUSES.items())
    for license_id, (title, version) in GNU_LICENSES.items():
        names[license_id] = (f"the {title}, version {version}",)
        templates.append((license_id, GNU_HEADER.format(title, version)))
    for code, title in CREATIVE_COMMONS.items():
        long_name = f"a Creative Commons {title} 4.0 International License"
        names[f"CC-{code}-4.0"] = (f"CC {code} 4.0", long_name)

    for license_id, aliases in names.items():
        for name in aliases:
            templates += [
                (license_id, notice.format(name)) for notice in NOTICE_TEMPLATES
            ]
            templates.append((license_id, name.removeprefix("the ").removeprefix("a ")))
    spdx_ids = sorted({*names, *CLAUSES})
    templates += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in spdx_ids
    ]
    return [*templates, (PROPRIETARY, "All rights reserved.")]
