"""License notice templates used by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice that matches texts containing at least the fraction ``min_score`` of its words.

    The words must appear in order. A ``min_score`` of 1 requires an exact, contiguous phrase.
    """

    label: str
    text: str
    min_score: float = 0.75


PHRASES = (
    LicenseTemplate("cc-by", "cc by", 1.0),
    LicenseTemplate("gpl", "general public license", 1.0),
    LicenseTemplate("reserved", "all rights reserved", 1.0),
)

# Short notices and standard headers for well-known licenses.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 1.0),
    LicenseTemplate(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 1.0),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("mit", "under the MIT License", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = PHRASES + NOTICES
