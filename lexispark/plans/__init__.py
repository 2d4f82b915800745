"""Jobs that compose the operators into dictionary builds."""
