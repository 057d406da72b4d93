"""Default templates for license detection. Pass a custom list to cover more licenses."""

from __future__ import annotations

from typing import NamedTuple

# Identifiers for notices that name no license: one refers to the license file, the other grants no rights.
SEE_LICENSE_FILE = "LicenseRef-See-License-File"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its text."""

    license: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["The Artistic License"],
    "Artistic-2.0": ["The Artistic License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Zlib": ["zlib License"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
# Creative Commons conditions and versions. An omitted variant would be misclassified as a more permissive one.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"Creative Commons {conditions} {version} {jurisdiction} License",
    ]
    for code, conditions in _CC_CONDITIONS.items()
    for version, jurisdiction in _CC_VERSIONS.items()
}
_NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
)
_LICENSE_FILE_NOTICES = (
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "This source code is licensed under the license found in the LICENSE file in the root directory of this tree.",
    "See the LICENSE file for details.",
)

# Standard full texts for short licenses; standard headers and titles for long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_APACHE_FOUNDATION_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""


def default_templates() -> list[LicenseTemplate]:
    """Return templates for common software and content licenses, and for notices that name no license."""
    templates = []
    for spdx_id, names in _LICENSE_NAMES.items():
        notices = [
            f"SPDX-License-Identifier: {spdx_id}",
            *(fmt.format(name) for name in names for fmt in _NOTICE_FORMATS),
        ]
        if "GPL" in spdx_id:
            name, version = names[0].split(", ")
            notices.append(_GNU_HEADER.format(name=name, version=version))
        templates += [LicenseTemplate(spdx_id, notice) for notice in notices]
    return [
        *templates,
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD.format("")),
        LicenseTemplate("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER),
        LicenseTemplate("Apache-2.0", _APACHE_FOUNDATION_HEADER),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
        LicenseTemplate(
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        *(
            LicenseTemplate(SEE_LICENSE_FILE, notice)
            for notice in _LICENSE_FILE_NOTICES
        ),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
