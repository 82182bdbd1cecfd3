"""Plans built from the rule log: decoded commands, versions and rule sets."""
