"""The default mapping from job categories to industries."""

UNMAPPED_INDUSTRY = "Other / Miscellaneous"
UNKNOWN_INDUSTRY = "Unknown"

# Maps the job board's category names to industries. Used when no mapping table is given.
DEFAULT_INDUSTRIES = {
    "Accounting / Auditing / Taxation": "Business & Professional Services",
    "Admin / Secretarial": "Business & Professional Services",
    "Banking and Finance": "Business & Professional Services",
    "Consulting": "Business & Professional Services",
    "Insurance": "Business & Professional Services",
    "Legal": "Business & Professional Services",
    "Professional Services": "Business & Professional Services",
    "Risk Management": "Business & Professional Services",
    "Engineering": "Engineering & Technical",
    "Information Technology": "Engineering & Technical",
    "Precision Engineering": "Engineering & Technical",
    "Repair and Maintenance": "Engineering & Technical",
    "Telecommunications": "Engineering & Technical",
    "Advertising / Media": "Sales, Marketing & Retail",
    "Events / Promotions": "Sales, Marketing & Retail",
    "Marketing / Public Relations": "Sales, Marketing & Retail",
    "Sales / Retail": "Sales, Marketing & Retail",
    "Wholesale Trade": "Sales, Marketing & Retail",
    "Healthcare / Pharmaceutical": "Healthcare & Life Sciences",
    "Medical / Therapy Services": "Healthcare & Life Sciences",
    "Environment / Health": "Healthcare & Life Sciences",
    "Customer Service": "Hospitality & Services",
    "F&B": "Hospitality & Services",
    "Hospitality": "Hospitality & Services",
    "Personal Care / Beauty": "Hospitality & Services",
    "Travel / Tourism": "Hospitality & Services",
    "Architecture / Interior Design": "Creative & Design",
    "Design": "Creative & Design",
    "Entertainment": "Creative & Design",
    "Logistics / Supply Chain": "Manufacturing & Logistics",
    "Manufacturing": "Manufacturing & Logistics",
    "Purchasing / Merchandising": "Manufacturing & Logistics",
    "Building and Construction": "Construction & Real Estate",
    "Real Estate / Property Management": "Construction & Real Estate",
    "General Management": "Management & HR",
    "Human Resources": "Management & HR",
    "Education and Training": "Education & Training",
    "Sciences / Laboratory / R&D": "Research & Development",
    "Public / Civil Service": "Public Sector & Social Services",
    "Social Services": "Public Sector & Social Services",
    "General Work": "General & Support Services",
    "Security and Investigation": "General & Support Services",
    "Others": "Other / Miscellaneous",
}
