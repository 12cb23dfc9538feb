"""Default licence templates as (SPDX identifier, text) pairs. A licence may have several."""

# Short licence statements, plus the standard notices and grants specified by the licences.
_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        """This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    ),
    (
        "GPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    (
        "AGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-2.1-or-later",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    ),
    (
        "EPL-2.0",
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at""",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "BSD-2-Clause",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution. THIS SOFTWARE IS PROVIDED BY""",
    ),
    (
        "BSD-3-Clause",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution. 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
)

# Creative Commons licence names by code, and the supported versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_CC_TEMPLATES = tuple(
    (f"CC-{code}-{version}", f"{name} {version}")
    for code, terms in _CC_TERMS.items()
    for version in _CC_VERSIONS
    for name in (
        f"CC {code}",
        f"Creative Commons {terms if version == '4.0' else terms.replace('Derivatives', 'Derivs')}",
    )
)
_SPDX_TAGS = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in dict(_NOTICES + _CC_TEMPLATES)
    if not spdx_id.startswith("LicenseRef-")
)

TEMPLATES = _NOTICES + _CC_TEMPLATES + _SPDX_TAGS
