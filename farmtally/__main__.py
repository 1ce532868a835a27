from farmtally.cli import main

main()
