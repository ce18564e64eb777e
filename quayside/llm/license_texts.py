"""Licence notices that a scan looks for, as published by their authors."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_3 = f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_CC0 = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
to this software to the public domain worldwide."""
_CC0_WAIVER = """To the extent possible under law, the author has waived all copyright and related or neighboring rights
to this work."""
_MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""
_MPL_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
use this file except in compliance with the License."""
_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License"""


def _gnu(kind: str, version: str, later: bool = True) -> str:
    """The header that files under a GNU licence carry."""
    name = f"GNU {kind}General Public License"
    begin = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    if not later:
        return f"{begin} {name} version {version} as published by the Free Software Foundation."
    return (
        f"{begin} {name} as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version."
    )


#: Identifier, the word in the name, and version of each GNU licence.
_GNU = (
    ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
)

#: Licence identifier and notice; one licence may have several notices.
LICENSE_NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("BSD", _BSD),
    ("BSD-3-Clause", _BSD_3),
    ("ISC", _ISC),
    ("Zlib", _ZLIB),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", _CC0),
    ("CC0-1.0", _CC0_WAIVER),
    ("MPL-2.0", _MPL_2),
    ("MPL-2.0", "licensed under the Mozilla Public License, version 2.0"),
    ("MPL-1.1", _MPL_1),
    ("EPL-2.0", f"{_EPL} 2.0"),
    ("EPL-1.0", f"{_EPL} v1.0"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    *((f"{name}-or-later", _gnu(kind, version)) for name, kind, version in _GNU),
    *((f"{name}-only", _gnu(kind, version, later=False)) for name, kind, version in _GNU),
    ("all-rights-reserved", "All rights reserved"),
)
