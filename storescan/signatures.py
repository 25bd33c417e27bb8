"""Signatures for detecting a commerce platform on its storefront pages."""

import re
from dataclasses import dataclass, replace

FULL = "full"
SCRIPT_ONLY = "script_only"


@dataclass(frozen=True)
class Rule:
    """A detection rule that labels a page with `method` if its `field` matches the regex `pattern`.

    `field` is one of the columns of `operators.pages.page_fields`. ASCII case is ignored.
    """

    method: str
    field: str
    pattern: str


@dataclass(frozen=True)
class Platform:
    """A commerce platform whose storefronts should be detected.

    `marker` is an ASCII keyword present in every rule match; records without it are never
    parsed. `hosted_suffix` is the suffix of platform-hosted subdomains, which do not count
    as store domains. `rules` are ordered from strongest to weakest.
    """

    marker: str
    hosted_suffix: str
    rules: tuple[Rule, ...]

    @classmethod
    def from_domain(cls, domain: str) -> "Platform":
        """Build a platform with the five standard signatures derived from its `domain`."""
        domain = domain.lower()
        marker = domain.partition(".")[0]
        name_re = re.escape(marker)
        domain_re = re.escape(domain)
        # Response header, asset hosts, generator tag, hosted subdomain and script variable.
        rules = (
            Rule("header", "headers_json", rf"x-{name_re}-stage"),
            Rule(
                "script_src",
                "script_urls",
                rf"cdn\.{domain_re}|{name_re}cdn|{name_re}cloud|{domain_re}/s/files",
            ),
            Rule("meta_tag", "meta_contents", rf"""content=["']{name_re}["']"""),
            Rule("platform_link", "link_urls", rf"[a-z0-9-]\.my{domain_re}"),
            Rule("inline_js", "head_json", rf"{name_re}\.shop"),
        )
        return cls(marker, f".my{domain}", rules)

    @property
    def methods(self) -> list[str]:
        return [rule.method for rule in self.rules]

    def in_mode(self, mode: str) -> "Platform":
        """Return the platform with only script URL rules in 'script_only' mode, else unchanged."""
        if mode != SCRIPT_ONLY:
            return self
        return replace(
            self, rules=tuple(r for r in self.rules if r.field == "script_urls")
        )


DEFAULT_PLATFORM_DOMAIN = "vendrel.example"
DEFAULT_PLATFORM = Platform.from_domain(DEFAULT_PLATFORM_DOMAIN)
