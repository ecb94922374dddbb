"""Openings and notices of common licences, as they stand in source files."""

import pytest

from textloom.llm.licenses import find_licenses

APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
AGPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute it:

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software."""
ECLIPSE = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/"""


@pytest.mark.parametrize("text, license_id", [
    (APACHE, "Apache-2.0"), (GPL, "GPL-3.0"), (AGPL, "AGPL-3.0"), (BOOST, "BSL-1.0"),
    (ZLIB, "Zlib"), (UNLICENSE, "Unlicense"), (ECLIPSE, "EPL-2.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
     "CC-BY-3.0"),
    ("Creative Commons Attribution 3.0 Unported", "CC-BY-3.0"),
    ("Text and pictures: CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
     " License.", "CC-BY-NC-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Released under CC-BY-ND 2.5", "CC-BY-ND-2.5")])
def test_openings_and_notices(text, license_id):
    for mark in ("", "# ", " * "):
        marked = "\n".join(mark + line for line in text.split("\n"))
        assert [f[0] for f in find_licenses(marked)] == [license_id], mark


@pytest.mark.parametrize("text", [
    "We prefer the Eclipse Public License 2.0 to others.", "They met in the public domain.",
    "The cc by mail went to 4.0 people.", "Apache licenses are common.", "Permission is granted."])
def test_prose_about_licences_is_no_notice(text):
    assert find_licenses(text) == []
