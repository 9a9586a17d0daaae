"""Namespaces and terms of the knowledge base the ready-made jobs run on."""

# Namespace prefixes (written without the leading '<').
INTERNAL = "http://kb.example.org/"
ITEM = "http://kb.example.org/entity/Q"
FACT = "http://kb.example.org/prop/direct/P"
STATEMENT = "http://kb.example.org/entity/statement/"
REFERENCE = "http://kb.example.org/reference/"
VALUE = "http://kb.example.org/value/"
CLAIM = "http://kb.example.org/prop/P"
STATEMENT_VALUE = "http://kb.example.org/prop/statement/P"
QUALIFIER = "http://kb.example.org/prop/qualifier/P"

# Predicates.
INSTANCE_OF = "<http://kb.example.org/prop/direct/P1>"
SUBCLASS_OF = "<http://kb.example.org/prop/direct/P2>"
SEX = "<http://kb.example.org/prop/direct/P3>"
BIRTH_DATE = "<http://kb.example.org/prop/direct/P4>"
BIRTHPLACE = "<http://kb.example.org/prop/direct/P5>"
COUNTRY = "<http://kb.example.org/prop/direct/P6>"
AUTHOR = "<http://kb.example.org/prop/direct/P11>"
REGISTRY_ID = "<http://kb.example.org/prop/direct/P16>"
IMAGE = "<http://kb.example.org/prop/direct/P18>"
ALIAS = "<http://www.w3.org/2004/02/skos/core#altLabel>"
DESCRIPTION = "<http://schema.org/description>"
SAME_AS = "<http://www.w3.org/2002/07/owl#sameAs>"
DERIVED_FROM = "<http://www.w3.org/ns/prov#wasDerivedFrom>"
RANK = "<http://kb.example.org/ontology#rank>"
CLAIM_PREFIX = "<http://kb.example.org/prop/P"
STATEMENT_VALUE_PREFIX = "<http://kb.example.org/prop/statement/P"
STATED_IN = "<http://kb.example.org/prop/reference/P19>"

# Ranks of statements.
PREFERRED = "<http://kb.example.org/ontology#PreferredRank>"
NORMAL = "<http://kb.example.org/ontology#NormalRank>"

# Classes and entities used by the standard subsets.
ROOT_CLASS = "<http://kb.example.org/entity/Q1000>"
PERSON_CLASS = "<http://kb.example.org/entity/Q1001>"
PLACE_CLASS = "<http://kb.example.org/entity/Q1002>"
ENTITY_Q100 = "<http://kb.example.org/entity/Q100>"
ENTITY_Q101 = "<http://kb.example.org/entity/Q101>"
ENTITY_Q102 = "<http://kb.example.org/entity/Q102>"
