"""Text templates for common licenses and their standard notices, keyed by SPDX identifier.

Long licenses are identified by their titles and notices. The scanner accepts any mapping with the same structure.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""


def _short_templates(spdx_id: str, *names: str) -> list[str]:
    """Return the SPDX tag and one-line notices for a license."""
    notices = [
        f"{verb} under {name}" for name in names for verb in ("Licensed", "Released")
    ]
    return [f"SPDX-License-Identifier: {spdx_id}", *notices]


def _gnu_templates(spdx_id: str, name: str, version: str, date: str) -> list[str]:
    notice = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""
    return [
        *_short_templates(spdx_id, f"the {name}, version {version}"),
        f"{name} Version {version}, {date}",
        notice,
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return _short_templates(
        f"CC-{code}-4.0",
        f"CC {code} 4.0",
        f"a Creative Commons {name} 4.0 International License",
    )


TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        *_short_templates("Apache-2.0", "the Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        _APACHE_NOTICE,
    ],
    "BSD-2-Clause": [
        *_short_templates("BSD-2-Clause", "the BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_short_templates("BSD-3-Clause", "the BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _short_templates("CC0-1.0", "CC0 1.0 Universal"),
    "GPL-2.0": _gnu_templates(
        "GPL-2.0", "GNU General Public License", "2", "June 1991"
    ),
    "GPL-3.0": _gnu_templates(
        "GPL-3.0", "GNU General Public License", "3", "29 June 2007"
    ),
    "ISC": [*_short_templates("ISC", "the ISC License"), _ISC_GRANT],
    "LGPL-2.1": _gnu_templates(
        "LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": [*_short_templates("MIT", "the MIT License"), _MIT_GRANT],
    "MPL-2.0": [
        *_short_templates("MPL-2.0", "the Mozilla Public License, Version 2.0"),
        _MOZILLA_NOTICE,
    ],
    "Unlicense": [
        *_short_templates("Unlicense", "the Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
